"""Byte-level BPE over whole text columns: token ids with character offsets, and back to text.

The ``tokenizers`` library works on characters, so each of the 256 bytes stands for one printable
character; the same table, reversed, turns ids back into bytes.  A token may hold only a part of a
character's bytes.  Decoding therefore works on bytes, and gives the parts of a character that is
cut at either end of a row apart, so rows that are pieces of one text can be joined.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from tickerflow.llm.words import text_bytes, text_slices

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How text is cut before merging; the rank files were made with it.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces whose tokens a worker remembers, and their characters; beyond either it starts afresh.
REMEMBERED_PIECES = 400_000
REMEMBERED_CHARACTERS = 1 << 24


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    table = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [table[b] for b in range(256)]


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 and a number on each line."""
    lines = spark.read.text(path if "://" in path else "file://" + os.path.abspath(path)).collect()
    pairs = (line.value.split() for line in lines if line.value)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges by rank: of all neighbours that form a token, the lowest rank first."""
    table = byte_characters()
    name = {token: "".join(table[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        cuts = ((token[:i], token[i:]) for i in range(1, len(token)))
        merges += [(name[a], name[b]) for a, b in cuts if a in ranks and b in ranks]
    made = Tokenizer(models.BPE({name[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return made


def token_widths(ranks: dict[bytes, int]) -> np.ndarray:
    """The number of bytes of each token id."""
    widths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    widths[list(ranks.values())] = [len(token) for token in ranks]
    return widths


class PieceEncoder:
    """Encodes texts piece by piece: a piece that was met before is not merged again."""

    def __init__(self, model: str, width: np.ndarray, pattern: str = SPLIT_PATTERN):
        """``model`` is a serialised tokenizer; ``width`` has the number of bytes of each token id."""
        self._tokenizer, self._width = Tokenizer.from_str(model), width
        self._cut = regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        self._code: dict[str, int] = {}
        self._characters = 0
        self._begin, self._size, self._ids = (np.empty(0, np.int32) for _ in range(3))

    def _learn(self, pieces: list[str]) -> None:
        ids = np.array(self._tokenizer.encode_batch_fast([pieces], is_pretokenized=True, add_special_tokens=False)[0].ids, np.int32)
        # A piece ends where the bytes of its tokens do.
        ends = np.searchsorted(np.cumsum(self._width[ids]), text_bytes(pa.array(pieces))[1][1:]) + 1
        sizes = np.diff(ends, prepend=0).astype(np.int32)
        self._begin = np.concatenate((self._begin, len(self._ids) + np.cumsum(sizes, dtype=np.int32) - sizes))
        self._size = np.concatenate((self._size, sizes))
        self._ids = np.concatenate((self._ids, ids))
        self._code.update(zip(pieces, range(len(self._code), len(self._code) + len(pieces))))
        self._characters += sum(map(len, pieces))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and texts + 1 edges."""
        if len(self._code) > REMEMBERED_PIECES or self._characters > REMEMBERED_CHARACTERS:
            self._forget()
        cut = [self._cut(t) for t in texts]
        pieces = list(chain.from_iterable(cut))
        if new := list(set(pieces) - self._code.keys()):
            self._learn(new)
        codes = np.fromiter(map(self._code.__getitem__, pieces), np.int32, len(pieces))
        sizes = self._size[codes]
        ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        ids = self._ids[np.arange(ends[-1]) + np.repeat(self._begin[codes] - ends[:-1], sizes)]
        return ids, ends[np.concatenate(([0], np.cumsum([len(x) for x in cut], dtype=np.int64)))]


def character_spans(data: np.ndarray, edges: np.ndarray, widths: np.ndarray, token_edges: np.ndarray) -> np.ndarray:
    """First character, and character after it, of each token: from the texts' bytes and the tokens' widths."""
    seen = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)  # characters begun up to and with each byte
    ends = np.cumsum(widths)
    spans = np.vstack((seen[ends - widths] - 1, seen[ends - 1]))
    before = np.concatenate(([0], seen))[edges[:-1]]
    return spans - np.repeat(before, np.diff(token_edges)).astype(np.int32)


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of each whole text, with the characters each token covers.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are ignored.  Returns one
    row per row: doc_id, ids, starts and ends (arrays of equal length; token i covers characters
    starts[i] to ends[i], and parts of one character all cover it).  A null text is an empty one.
    Strings that name special tokens are ordinary text.
    """
    model = docs.sparkSession.sparkContext.broadcast((tokenizer(ranks).to_str(), token_widths(ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = PieceEncoder(*model.value), model.value[1]
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                texts = texts.fill_null("")
                ids, edges = encoder.encode(texts.to_pylist())
                spans = character_spans(*text_bytes(texts), width[ids], edges)
                lists = (pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(row)) for row in (ids, *spans))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), *lists],
                    names=["doc_id", "ids", "starts", "ends"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    )


def decode(encoded: DataFrame, ranks: dict[bytes, int], keep: list[str] | None = None) -> DataFrame:
    """The text of each row's ``ids``.

    Returns doc_id, the columns to ``keep``, head, text and tail.  ``head`` holds the bytes at the start that end a character
    begun before the row, ``tail`` those at the end of an unfinished one; both are empty for whole
    texts.  In between, bytes that are no UTF-8 become U+FFFD.  A null ``ids`` gives an empty text;
    an id that the ranks do not have is an error.
    """
    tokens: list[bytes] = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    table = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = np.frombuffer(b"".join(table.value), np.uint8)
        sizes = np.array([len(t) for t in table.value])
        begins = np.cumsum(sizes) - sizes
        for batch in batches:
            ids = batch.column(1)
            rows = [text_parts(_bytes_of(row.values.to_numpy(), letters, begins, sizes)) if row.is_valid else (b"", "", b"") for row in ids]
            head, text, tail = zip(*rows) if rows else ((), (), ())
            made = [pa.array(head, pa.binary()), pa.array(text, pa.string()), pa.array(tail, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], *made], schema=pa.schema([batch.schema.field(0), *list(batch.schema)[2:], *_PARTS]))

    rows = encoded.select("doc_id", "ids", *(keep or []))
    return rows.mapInArrow(run, StructType([f for f in rows.schema if f.name != "ids"]).add("head", "binary").add("text", "string").add("tail", "binary"))


_PARTS = [pa.field("head", pa.binary()), pa.field("text", pa.string()), pa.field("tail", pa.binary())]


def _bytes_of(ids: np.ndarray, letters: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> bytes:
    if len(ids) and (ids.min() < 0 or ids.max() >= len(sizes) or not sizes[ids].all()):
        raise ValueError("a token id is not in the ranks")
    own = sizes[ids]
    ends = np.cumsum(own)
    return letters[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[ids] - ends + own, own)].tobytes()


def text_parts(data: bytes) -> tuple[bytes, str, bytes]:
    """Bytes that end an earlier character, whole characters, bytes of an unfinished character."""
    first = next((i for i, b in enumerate(data[:4]) if b & 0xC0 != 0x80), min(len(data), 4))
    first = first if first < 4 else 0
    last = len(data)
    for i in range(1, min(4, len(data) - first + 1)):
        lead = data[-i]
        if lead & 0xC0 != 0x80:
            wanted = 4 if lead >= 0xF0 else 3 if lead >= 0xE0 else 2 if lead >= 0xC0 else 1
            last -= i if wanted > i else 0
            break
    return data[:first], data[first:last].decode("utf-8", errors="replace"), data[last:]
