"""Which fields landed documents have, with which types and since when, to notice when a feed changes its format."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.timefmt import BATCH_ONE_EPOCH, SECONDS_PER_DAY, instant_seconds

_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
_COUNTED = "path string, json_type string, documents long, first_batch long, last_batch long"
#: Documents whose fields are counted together before they leave a task.
_TOGETHER = 5000


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


#: Numbers stay text-sized: only their type matters, and a very long one is costly to convert.
_DECODER = json.JSONDecoder(parse_constant=_not_json, parse_int=lambda _: 0, parse_float=lambda _: 0)


def field_types(text: str) -> set[tuple[str, str]]:
    """Path and type of every value in a JSON document; none if it is not valid JSON.

    ``$`` is the document, ``.name`` a field and ``[]`` any element of an array.
    A document nested too deeply for the parser counts as not valid.
    """
    try:
        document = _DECODER.decode(text)
    except (ValueError, RecursionError):
        return set()
    found, waiting = set(), [("$", document)]
    while waiting:
        path, value = waiting.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, len(whole), _TOGETHER):
            part, counted = whole.slice(start, _TOGETHER), {}
            for text, batch in zip(part["raw_json"], part["batch"].to_pylist()):
                for field in field_types(text.as_py() or ""):
                    n, first, last = counted.get(field, (0, batch, batch))
                    counted[field] = (n + 1, min(first, batch), max(last, batch))
            rows = [(*_writable(field), *counts) for field, counts in counted.items()]
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["path", "json_type", "documents", "first_batch", "last_batch"])


def _writable(field: tuple[str, str]) -> tuple[str, str]:
    """The field with half characters in its name, which JSON can escape but no text can hold, as question marks."""
    path, json_type = field
    return path.encode("utf-8", "replace").decode(), json_type


def _profile(documents: DataFrame, batch: Column) -> DataFrame:
    counted = documents.select("raw_json", batch.cast("long").alias("batch")).mapInArrow(_count_fields, _COUNTED)
    return counted.groupBy("path", "json_type").agg(
        F.sum("documents").alias("documents"), F.min("first_batch").alias("first_batch"), F.max("last_batch").alias("last_batch")
    )


def document_field_profile(landed: dict[str, DataFrame]) -> DataFrame:
    """source, path, json_type, documents, first_batch and last_batch of every field in tables of landed documents.

    Tables without ``batch_seq`` are history lists, which belong to the batch of the day they were fetched.
    Each task sends on only its counts, so the shuffle grows with the different fields, not with the documents.
    """
    day = F.floor((instant_seconds(F.col("fetched_at")) - BATCH_ONE_EPOCH) / SECONDS_PER_DAY) + 1
    parts = [
        _profile(documents, F.col("batch_seq") if "batch_seq" in documents.columns else day).select(F.lit(source).alias("source"), "*")
        for source, documents in landed.items()
    ]
    return reduce(DataFrame.unionByName, parts)
