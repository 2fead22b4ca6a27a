"""Byte-level BPE encoding and decoding, with the merging done by DuckDB queries inside Spark tasks.

A text is cut into pieces by the tokenizer's split pattern.  The pieces of a
slice of documents that were not met before become rows of (word, position,
token, next position), starting with one token for each byte.  A recursive query joins
neighbouring tokens with the merge table and contracts every word's leftmost pair
of lowest rank, until no word has a pair left.  Where the order cannot matter, equal pairs of a word
are contracted in the same step, so long unbroken runs take few steps.  Decoding joins ids with the
vocabulary and concatenates their bytes in order.

Nothing larger than a slice is held: known pieces are forgotten when there are too many.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .buffers import text_slices

RANK_FILE = "byte_bpe_50k.tiktoken"
#: White space is named by its Unicode property, since the short form means slightly different sets in different libraries.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: White space of Unicode.  A single space before other characters always starts a new piece, so texts are first cut there.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(rf" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
MAX_KNOWN = 800_000
SLICE = 1 << 20

_MERGE = """
with recursive state(word, pos, token, next, done) as (
    select word, pos, token, next, false from start
    union all
    (with paired as materialized (
        select s.word, s.pos, s.token, s.next, f.next as beyond, m.made, m.settled, m.made * 4294967296 + s.pos as own
        from state s left join state f on f.pos = s.next left join merges m on m.pair = s.token * 65536 + f.token
        where not s.done
    ), lowest as materialized (
        select word, min(own) as best, arg_min(next, own) as gone from paired group by word
    ), again as (
        select distinct word from paired join lowest using (word) where settled and made = best // 4294967296 and own > best
    ), found as (
        select pos, next, row_number() over (order by pos) as place, lag(next) over (order by pos) as reached
        from paired join lowest using (word) where made = best // 4294967296 and word in (select word from again)
    ), runs as (
        select *, max(case when reached = pos then 0 else place end) over (order by pos rows unbounded preceding) as first from found
    ), more as materialized (
        select pos, next from runs where (place - first) % 2 = 0
    )
    select word, p.pos,
           case when own = best or more.pos is not null then made else token end,
           case when own = best or more.pos is not null then beyond else p.next end,
           best is null
    from paired p join lowest using (word) left join more on more.pos = p.pos left join more before on before.next = p.pos
    where before.next is null and p.pos is distinct from gone)
)
select word, token from state where done order by word, pos
"""


def read_ranks(path: str) -> bytes:
    """The contents of a rank file: a token in base 64 and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


class Tokenizer:
    """The merge table of one rank file in an in-memory database, and the pieces met so far."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.ranks = ranks
        self.split = regex.compile(SPLIT)
        self.bytes_first = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.known: dict[str, bytes] = {}
        merges = [
            (ranks[token[:i]] * 65536 + ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        pair, made = (pa.array(column, pa.int64()) for column in zip(*merges))
        self.db = duckdb.connect(":memory:", config={"threads": 1, "memory_limit": "400MB"})
        # A token is settled if no pair with it makes a lower one: then all its pairs can be merged before any other.
        early = {part for key, rank in merges for part in divmod(key, 65536) if rank <= part}
        settled = pa.array([rank not in early for _, rank in merges])
        self._table("merges", pa.table({"pair": pair, "made": made, "settled": settled}))
        letters = pa.array([token.decode("latin-1") for token in ranks])
        self._table("vocabulary", pa.table({"token": pa.array(list(ranks.values()), pa.int32()), "letters": letters}))

    def _table(self, name: str, rows: pa.Table) -> None:
        self.db.register("incoming", rows)
        self.db.execute(f"create or replace table {name} as select * from incoming")
        self.db.unregister("incoming")

    def _learn(self, pieces: list[str]) -> None:
        """Find the ids of new pieces.  A piece that is a token itself is not merged."""
        words = []
        for piece in pieces:
            data = piece.encode()
            rank = self.ranks.get(data)
            if rank is None:
                words.append((piece, data))
            else:
                self.known[piece] = np.int32(rank).tobytes()
        if not words:
            return
        lengths = np.array([len(data) for _, data in words])
        ends = np.cumsum(lengths)
        tokens = self.bytes_first[np.frombuffer(b"".join(data for _, data in words), dtype=np.uint8)]
        following = np.arange(1, len(tokens) + 1)
        last = np.zeros(len(tokens), dtype=bool)
        last[ends - 1] = True
        self._table("start", pa.table({
            "word": np.repeat(np.arange(len(words)), lengths),
            "pos": following - 1,
            "token": tokens.astype(np.int64),
            "next": pa.array(following, mask=last),
        }))
        found = self.db.sql(_MERGE).to_arrow_table()
        word, token = found["word"].to_numpy(), found["token"].to_numpy().astype(np.int32)
        cuts = np.searchsorted(word, np.arange(len(words) + 1))
        for i, (piece, _) in enumerate(words):
            self.known[piece] = token[cuts[i] : cuts[i + 1]].tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        chunked = [_CHUNK.findall(text) for text in texts]
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        new = {chunk: self.split.findall(chunk) for chunk in set().union(*chunked) if chunk not in self.known}
        self._learn([piece for piece in set().union(*new.values()) if piece not in self.known])
        for chunk, pieces in new.items():
            if len(pieces) > 1:
                self.known[chunk] = b"".join([self.known[piece] for piece in pieces])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), dtype=np.int32) for chunks in chunked]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes of each list of token ids."""
        lengths = [len(x) for x in ids]
        tokens = np.concatenate([np.empty(0, dtype=np.int32), *ids])
        self._table("ids", pa.table({
            "text": np.repeat(np.arange(len(ids)), lengths), "pos": np.arange(len(tokens)), "token": tokens,
        }))
        rows = self.db.execute(
            "select text, string_agg(letters, '' order by pos) from ids join vocabulary using (token) group by text"
        ).fetchall()
        texts = [b""] * len(ids)
        for text, letters in rows:
            texts[text] = letters.encode("latin-1")
        return texts


@lru_cache(maxsize=1)
def _tokenizer(rank_lines: bytes) -> Tokenizer:
    return Tokenizer(rank_lines)


def encode_column(text: Column, rank_lines: bytes) -> Column:
    """The token ids of a text column as an array; a NULL text has none.

    A tokenizer takes some 150 MB with the pieces it has met.  Each task makes its own and frees it at its end, since Spark
    keeps Python workers for the stages that follow.
    """
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer(rank_lines)
        for texts in batches:
            found = []
            for part in text_slices(texts, SLICE):
                found += tokenizer.encode([t or "" for t in texts.slice(part.first, part.last - part.first).to_pylist()])
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, dtype=np.int32), *found]))

    return F.arrow_udf(encode, "array<int>")(text)


def decode_column(ids: Column, rank_lines: bytes) -> Column:
    """The bytes of an array of token ids; a NULL array has none."""
    def decode(lists: pa.Array) -> pa.Array:
        tokenizer, found = _tokenizer(rank_lines), []
        for i in range(0, len(lists), 256):
            part = lists.slice(i, 256)
            found += tokenizer.decode([np.asarray(x.values if x.is_valid else [], dtype=np.int32) for x in part])
        return pa.array(found, pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def token_digests(documents: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the bytes decoded from them.

    One row per input row; a NULL text counts as empty, other columns are ignored.
    """
    rank_lines = read_ranks(rank_path)

    def digests(texts: pa.Array) -> pa.Array:
        tokenizer, rows = _tokenizer(rank_lines), []
        for part in text_slices(texts, SLICE):
            ids = tokenizer.encode([t or "" for t in texts.slice(part.first, part.last - part.first).to_pylist()])
            for own, decoded in zip(ids, tokenizer.decode(ids)):
                listed = " ".join(map(str, own.tolist())).encode()
                rows.append((len(own), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        columns = list(zip(*rows)) or [[], [], []]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    read = F.arrow_udf(digests, "struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    return documents.select(F.col(id_column), read(F.col(text_column)).alias("t")).select(id_column, "t.*")


def tokenized_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token digests of every document of a folder's ``documents`` table; the tokenizer's folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), path)
