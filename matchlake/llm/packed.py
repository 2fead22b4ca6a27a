"""Compressed texts, for shuffles that move whole documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _pack(texts: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd")
    packed = []
    for text in texts.cast(pa.binary()):
        data = text.as_py()
        packed.append(len(data).to_bytes(8, "little") + codec.compress(data, asbytes=True) if data else None)
    return pa.array(packed, pa.binary())


def packed(text: Column) -> Column:
    """A text column in compressed form; NULL and empty texts become NULL."""
    return F.arrow_udf(_pack, "binary")(text)


def unpack(data: bytes | None) -> bytes:
    """The UTF-8 bytes of a packed text."""
    return pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True) if data else b""
