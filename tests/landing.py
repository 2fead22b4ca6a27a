"""Build small landing folders from rows written in the test."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timedelta, timezone

from matchlake.functions.timefmt import BATCH_ONE_EPOCH
from matchlake.schemas import LANDED


def landed_at(batch: int, hour: int = 12) -> datetime:
    return datetime.fromtimestamp(BATCH_ONE_EPOCH, tz=timezone.utc) + timedelta(days=batch - 1, hours=hour)


def doc(obj) -> str:
    return obj if isinstance(obj, str) else json.dumps(obj, separators=(",", ":"), ensure_ascii=False)


def write_landing(spark, root, matches=(), players=(), teams=(), heroes=(), history=()) -> str:
    """Write the five landed tables under ``root/<uuid>``; rows are (batch, document) pairs.

    history rows are (fetch_id, team_id, batch, document).
    """
    base = f"{root}/landing-{uuid.uuid4().hex[:8]}"
    rows = {
        "match_docs": [
            (json.loads(doc(d)).get("match_id") if _is_obj(d) and isinstance(json.loads(doc(d)).get("match_id"), int) else 0,
             7001, b, landed_at(b), doc(d))
            for b, d in matches
        ],
        "player_docs": [(1, b, landed_at(b), doc(d)) for b, d in players],
        "team_docs": [(1, b, landed_at(b), doc(d)) for b, d in teams],
        "hero_docs": [(b, landed_at(b, 1), doc(d)) for b, d in heroes],
        "history_docs": [(f, t, landed_at(b, 18), doc(d)) for f, t, b, d in history],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, LANDED[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


def _is_obj(d) -> bool:
    try:
        return isinstance(json.loads(doc(d)), dict)
    except ValueError:
        return False
