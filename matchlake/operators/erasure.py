"""Clearing accounts from match documents, in their text and in their parsed rosters."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.schemas import ANONYMOUS_ACCOUNT

_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\],:]|[^\s"{}\[\],:]+')
_NAMES = {"personaname", "name"}
#: Documents that a task holds as Python strings at a time.
_HELD = 128


def _roster_entries(text: str) -> Iterable[tuple[int, int, list[tuple[str, int, int, int]]]]:
    """Start and end of each roster entry of a document, and the name, start, value start and end of its members."""
    open_parts: list[dict] = []
    before = None
    for token in _TOKEN.finditer(text):
        sign = token[0]
        part = open_parts[-1] if open_parts else None
        if sign in "}]," and part and part["key"]:
            part["members"].append((json.loads(part["key"][0]), part["key"].start(), part["value"], before.end()))
            part["key"] = None
        if sign in "{[":
            open_parts.append({"sign": sign, "start": token.start(), "key": None, "value": 0, "members": []})
        elif sign in "}]":
            open_parts.pop()
            if sign == "}" and len(open_parts) == 2 and open_parts[1]["sign"] == "[" and open_parts[0]["key"] and open_parts[0]["key"][0] == '"players"':
                yield part["start"], token.end(), part["members"]
        elif sign == ":":
            part["key"], part["value"] = before, token.end()
        before = token


def without_accounts_in(text: str, accounts: set[int]) -> str:
    """The document with the roster entries of the accounts made anonymous and nameless; all other text is kept."""
    pieces, end = [], 0
    for first, last, members in _roster_entries(text):
        values = [str(json.loads(text[value:stop])).strip() for name, _, value, stop in members if name == "account_id"]
        if not any(re.fullmatch(r"\+?[0-9]+", v) and int(v) in accounts for v in values):
            continue
        kept = [
            text[start:value] + str(ANONYMOUS_ACCOUNT) if name == "account_id" else text[start:stop]
            for name, start, value, stop in members
            if name not in _NAMES
        ]
        pieces += [text[end:first], "{" + ",".join(kept) + "}"]
        end = last
    return "".join([*pieces, text[end:]])


def without_accounts(raw_json: Column, accounts: list[int]) -> Column:
    """``without_accounts_in`` for a column of whole match documents; other texts lose their content."""
    wanted = set(accounts)

    def cleared(text: str | None) -> str | None:
        if text is None:
            return None
        try:
            json.loads(text)
        except ValueError:
            return None
        return without_accounts_in(text, wanted)

    def all_cleared(texts: pa.Array) -> pa.Array:
        parts = [texts.slice(start, _HELD) for start in range(0, max(len(texts), 1), _HELD)]
        return pa.concat_arrays([pa.array([cleared(t.as_py()) for t in part], pa.string()) for part in parts])

    return F.arrow_udf(all_cleared, "string")(raw_json)


def anonymous_entries(roster: Column, accounts: list[int]) -> Column:
    """A typed roster with the entries of the accounts made anonymous and nameless."""
    nothing = F.lit(None).cast("string")

    def cleared(e: Column) -> Column:
        anonymous = e.withField("account_id", F.lit(ANONYMOUS_ACCOUNT).cast("bigint"))
        for name in sorted(_NAMES):
            anonymous = anonymous.withField(f"{name}_state", F.lit("absent")).withField(name, nothing)
        return F.when(e["account_id"].isin(accounts), anonymous).otherwise(e)

    return F.transform(roster, cleared)


def names_account(raw_json: Column, accounts: list[int]) -> Column:
    """Whether a text, even a broken one, holds an account_id among the accounts."""
    found = F.regexp_extract_all(raw_json, F.lit(r'"account_id"\s*:\s*"?\s*\+?0*(\d+)'))
    return F.coalesce(F.exists(found, lambda i: i.isin([str(a) for a in accounts])), F.lit(False))
