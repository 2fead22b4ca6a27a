"""Incremental selection: which matches a rerun loads.

A rerun reads a followed team's recent-match list (a *history list*), keeps
its first ``depth`` entries in source order, sorts them by start time, and
loads up to ``limit`` entries that are not loaded yet **and** strictly newer
than the latest start time already loaded (the high-water mark).  Entries
that fail are labelled 'Already exists' (takes precedence) or 'Too old'.
Everything is a join against the loaded match ids, so any number of history
lists can be judged at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.timefmt import SECONDS_PER_DAY, epoch_text, instant_seconds
from matchlake.sources.documents import match_documents, read_history_lists
from matchlake.sources.landed import history_fetched_after_batch

INITIAL_LIMIT = 50
INCREMENTAL_LIMIT = 3
HISTORY_DEPTH = 100


def load_mode(fact_matches: DataFrame | None, limit: int | None = None, spark: SparkSession | None = None) -> DataFrame:
    """mode ('initial' when the match facts are missing or empty, else 'incremental') and match_limit."""
    if fact_matches is None:
        session = spark or SparkSession.getActiveSession()
        base = session.range(1).select(F.lit(0).cast("bigint").alias("n"))
    else:
        base = fact_matches.agg(F.count(F.lit(1)).alias("n"))
    initial = F.col("n") == 0
    default_limit = F.when(initial, F.lit(INITIAL_LIMIT)).otherwise(F.lit(INCREMENTAL_LIMIT))
    return base.select(
        F.when(initial, F.lit("initial")).otherwise(F.lit("incremental")).alias("mode"),
        (F.lit(limit) if limit is not None else default_limit).cast("int").alias("match_limit"),
    )


def high_water_mark(fact_matches: DataFrame) -> DataFrame:
    """One row: mark = the latest loaded start time, 0 when nothing is loaded."""
    return fact_matches.agg(F.coalesce(F.max("start_time"), F.lit(0).cast("bigint")).alias("mark"))


def history_window(history_docs: DataFrame, depth: int = HISTORY_DEPTH, oldest_first: bool = False) -> DataFrame:
    """fetch_id, team_id, rank, pos, match_id, start_time: each list's first ``depth`` entries, sorted.

    Entries are cut in source order first and only then sorted by start time
    (newest first unless ``oldest_first``), ties in source order, NULL start
    times last.  A window partition is one landed list.
    """
    entries = read_history_lists(history_docs).where(F.col("pos") < F.lit(depth))
    st = F.col("start_time").asc_nulls_last() if oldest_first else F.col("start_time").desc_nulls_last()
    w = Window.partitionBy("fetch_id").orderBy(st, F.col("pos").asc())
    return entries.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "fetch_id", "team_id", "rank", "pos", "match_id", "start_time"
    )


def judge_entries(window: DataFrame, fact_matches: DataFrame, mark: DataFrame) -> DataFrame:
    """Window entries with ``reason``: NULL when the entry qualifies, else 'Already exists' or 'Too old'.

    ``mark`` is the one-row high-water mark, used as a scalar subquery.
    """
    loaded = fact_matches.select("match_id").distinct().withColumn("_loaded", F.lit(True))
    j = window.join(loaded, "match_id", "left")
    too_old = F.col("start_time").isNull() | (F.col("start_time") <= mark.select("mark").scalar())
    reason = F.when(F.col("_loaded"), F.lit("Already exists")).when(too_old, F.lit("Too old"))
    return j.withColumn("reason", reason).drop("_loaded")


def select_new_matches(
    window: DataFrame, fact_matches: DataFrame, limit: int = INCREMENTAL_LIMIT
) -> DataFrame:
    """rank, match_id, start_time of the first ``limit`` qualifying entries of each list, in window order."""
    judged = judge_entries(window, fact_matches, high_water_mark(fact_matches)).where(F.col("reason").isNull())
    w = Window.partitionBy("fetch_id").orderBy("rank")
    picked = judged.withColumn("_sel", F.row_number().over(w)).where(F.col("_sel") <= F.lit(limit))
    return picked.select(
        "fetch_id", F.col("_sel").cast("int").alias("rank"), "match_id", "start_time", F.col("rank").alias("window_rank")
    )


def skip_reasons(window: DataFrame, fact_matches: DataFrame) -> DataFrame:
    """match_id, start_time, reason, start_time_text of every entry failing the new-match rule."""
    judged = judge_entries(window, fact_matches, high_water_mark(fact_matches)).where(F.col("reason").isNotNull())
    return judged.select(
        "match_id", "start_time", "reason", epoch_text(F.col("start_time")).alias("start_time_text")
    )


def label_entries(window: DataFrame, fact_matches: DataFrame, limit: int = INCREMENTAL_LIMIT) -> DataFrame:
    """fetch_id, rank, match_id, status for every kept entry of every list against one loaded state.

    status: 'selected' for the first ``limit`` qualifying entries of a list,
    'not reached' for later qualifying ones, else the skip reason.
    """
    judged = judge_entries(window, fact_matches, high_water_mark(fact_matches))
    ok = F.col("reason").isNull()
    w = Window.partitionBy("fetch_id", ok).orderBy("rank")
    n = F.row_number().over(w)
    status = F.when(~ok, F.col("reason")).when(n <= F.lit(limit), F.lit("selected")).otherwise(F.lit("not reached"))
    return judged.select("fetch_id", "rank", "match_id", status.alias("status"))


def successive_selections(entries: Iterable[Row], mark: int, empty: bool, limit: int | None) -> Iterator[tuple[int, int, int, list[int]]]:
    """run, mark before it, its limit and the matches it loads, for every run that has entries.

    Each run sees what the runs before it loaded, so the rule of ``select_new_matches`` is applied run after run.
    ``entries`` are ordered by run and rank and hold only matches that were not loaded before the first run and are newer than ``mark``;
    ``loads`` tells whether the run would find a valid document, and ``document_time`` is the start time in it.
    Only the mark and the matches loaded so far are kept.
    """
    loaded: set[int] = set()
    for run, listed in groupby(entries, key=lambda e: e.run):
        most = limit if limit is not None else INITIAL_LIMIT if empty else INCREMENTAL_LIMIT
        picked = [e for e in listed if e.match_id not in loaded and e.start_time > mark][:most]
        found = {e.match_id: e.document_time for e in picked if e.loads}
        yield run, mark, most, list(found)
        loaded |= found.keys()
        mark = max([mark, *(t for t in found.values() if t is not None)])
        empty = empty and not found


def attach_match_details(selected: DataFrame, match_docs: DataFrame) -> DataFrame:
    """match_id, rank, raw_json (lowest batch, ties greatest raw_json) of each selected match that landed."""
    docs = match_documents(match_docs).where(F.col("is_json") & F.col("doc_match_id").isNotNull())
    ids = selected.select("match_id").distinct()
    found = docs.join(ids, docs["doc_match_id"] == ids["match_id"], "left_semi")
    pick = F.max(F.struct((-F.col("batch_seq")).alias("nb"), F.col("raw_json"))).alias("w")
    first = found.groupBy(F.col("doc_match_id").alias("match_id")).agg(pick)
    return selected.join(first, "match_id").select(
        "match_id", "rank", F.col("w.raw_json").alias("raw_json"), (-F.col("w.nb")).alias("batch_seq")
    )


def pending_matches(fact_matches: DataFrame, team_facts: DataFrame) -> DataFrame:
    """Loaded matches with no team fact at all."""
    return fact_matches.select("match_id").join(team_facts.select("match_id"), "match_id", "left_anti")


def latest_history_fetch(history_docs: DataFrame, team_id: int) -> DataFrame:
    """The team's history list with the greatest fetched_at (ties: greatest fetch_id)."""
    h = history_docs.where(F.col("team_id") == F.lit(team_id))
    best = h.agg(F.max(F.struct("fetched_at", "fetch_id")).alias("b")).select(F.col("b.fetch_id").alias("fetch_id"))
    return h.join(best, "fetch_id", "left_semi")


def next_history_fetch(history_docs: DataFrame, team_id: int, cut: int) -> DataFrame:
    """The team's last history list of the first day after landing batch ``cut`` on which one was fetched."""
    later = history_fetched_after_batch(history_docs, cut).where(F.col("team_id") == F.lit(team_id))
    dated = later.withColumn("_day", F.floor(instant_seconds(F.col("fetched_at")) / SECONDS_PER_DAY))
    first = dated.agg(F.min("_day").alias("_day"))
    return latest_history_fetch(dated.join(first, "_day", "left_semi").drop("_day"), team_id)
