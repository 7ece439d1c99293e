"""SentencePiece over whole text columns: token ids with the bytes each covers, and back to text.

A model file carries a compiled character map: a trie from character sequences to what replaces
them.  Texts are normalised here, by the longest sequence of the map that begins at each place, and
every normalised character keeps the place it came from.  The library then encodes the normalised
text, and each piece is projected back to a span of bytes in the text as it was given.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tickerflow.llm.words import text_slices

MODEL_FILE = "piece_bpe_32k.model"
#: Stands for a blank in pieces.
BLANK = "▁"
#: Characters of words whose tokens a worker remembers; beyond, it starts afresh.
REMEMBERED_CHARACTERS = 1 << 23


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file."""
    path = path if "://" in path else "file://" + os.path.abspath(path)
    return bytes(spark.read.format("binaryFile").load(path).select("content").first().content)


def character_map(compiled: bytes) -> dict[str, str]:
    """The replacements of a compiled character map.

    The map holds the size of a double-array trie, its 32-bit cells, and the replacements, each
    ended by a zero byte.  The trie is read level by level, all cells of a level at once.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    cells = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
    texts = compiled[4 + size :]
    jump = (cells >> 10) << np.where(cells & 0x200, 8, 0)
    letters = np.arange(1, 256)
    found, at, keys = {}, np.array([0]), [b""]
    while len(at):
        ends = np.flatnonzero(cells[at] >> 8 & 1)
        for i, begin in zip(ends.tolist(), (cells[at[ends] ^ jump[at[ends]]] & 0x7FFFFFFF).tolist()):
            found[keys[i].decode()] = texts[begin : texts.index(0, begin)].decode()
        below = (at ^ jump[at])[:, None] ^ letters
        inside = below < len(cells)
        node, letter = np.nonzero(inside & (cells[np.where(inside, below, 0)] & 0x800000FF == letters))
        keys = [keys[i] + bytes((c + 1,)) for i, c in zip(node.tolist(), letter.tolist())]
        at = below[node, letter]
    return found


class Normaliser:
    """A model's way to normalise texts, with the place that each character came from."""

    def __init__(self, model: ModelProto):
        spec = model.normalizer_spec
        self._map = character_map(spec.precompiled_charsmap)
        self._longest = max(map(len, self._map), default=0)
        self._squeeze, self._prefix, self._escape = spec.remove_extra_whitespaces, spec.add_dummy_prefix, spec.escape_whitespaces
        self._at_end = model.trainer_spec.treat_whitespace_as_suffix
        several = [k for k in self._map if len(k) > 1]
        parts = [_one_of(k for k in self._map if len(k) == 1), _one_of(k[0] for k in several) + f"(?={_one_of(k[1] for k in several)})" if several else ""]
        self._candidate = re.compile("|".join(filter(None, parts))) if self._map else None

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its characters and its end the character of ``text`` where its source begins."""
        made, source = self._replace(text) if self._candidate else (text, np.arange(len(text) + 1))
        if self._squeeze:
            blank = _codes(made) == 0x20
            kept = ~(blank & np.concatenate(([True], blank[:-1])))
            made, source = "".join(np.array(list(made), dtype=object)[kept]) if not kept.all() else made, source[np.append(kept, True)]
        if not made:
            return "", source[-1:]
        made = made.replace(" ", BLANK) if self._escape else made
        blank = BLANK if self._escape else " "
        if self._prefix and not self._at_end:
            made, source = blank + made, np.concatenate((source[:1], source))
        if self._squeeze:
            made = made.rstrip(blank)
            source = source[: len(made) + 1]
        if self._prefix and self._at_end:
            made, source = made + blank, np.append(source, source[-1])
        return made, source

    def _replace(self, text: str) -> tuple[str, np.ndarray]:
        parts, sources, done, at = [], [], 0, 0
        while found := self._candidate.search(text, at):
            begin = found.start()
            end = next((begin + n for n in range(self._longest, 0, -1) if text[begin : begin + n] in self._map and begin + n <= len(text)), None)
            at = end or begin + 1
            if end:
                new = self._map[text[begin:end]]
                parts += [text[done:begin], new]
                sources += [np.arange(done, begin), np.full(len(new), begin)]
                done = end
        return "".join([*parts, text[done:]]), np.concatenate([*sources, np.arange(done, len(text) + 1)])


def _one_of(characters) -> str:
    characters = "".join(sorted(set(characters)))
    return f"[{re.escape(characters)}]" if characters else ""


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class PieceEncoder:
    """Encodes texts with a model, and finds the bytes of the text that each piece covers."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        self.normalise = Normaliser(proto)
        self._width = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        self._unknown = next(i for i, p in enumerate(proto.pieces) if p.type == p.UNKNOWN)
        # Where no piece reaches from a word over the blank behind it, words can be encoded one by one.
        apart = not proto.trainer_spec.treat_whitespace_as_suffix and not any(BLANK in p.piece.lstrip(BLANK) for p in proto.pieces)
        self._cut = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+" if apart else "(?s).+").findall
        self._known: dict[str, list[int]] = {}
        self._characters = 0
        spec = proto.normalizer_spec
        spec.precompiled_charsmap, spec.name = b"", "identity"
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self._library = SentencePieceProcessor(model_proto=proto.SerializeToString())

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the first byte and the byte after the last of each; parts of one character all cover it."""
        made, source = self.normalise(text)
        words = self._cut(made)
        self._learn(set(words))
        ids = np.fromiter(chain.from_iterable(map(self._known.__getitem__, words)), np.int32)
        widths = self._width[ids]
        if (unknown := ids == self._unknown).any():
            # An unknown piece is as long as what it stands for.
            pieces = list(chain.from_iterable(self._library.encode(words, out_type=str, num_threads=1)))
            widths[unknown] = [len(pieces[i].encode()) for i in np.flatnonzero(unknown)]
        ends = np.cumsum(widths)
        character = np.cumsum((np.frombuffer(made.encode(), np.uint8) & 0xC0) != 0x80)  # characters begun up to each byte
        place = np.concatenate(([0], np.cumsum(_byte_sizes(_codes(text)))))[source]
        return ids, place[character[ends - widths] - 1], place[character[ends - 1]]

    def _learn(self, words: set[str]) -> None:
        if self._characters > REMEMBERED_CHARACTERS:
            self._known, self._characters = {}, 0
        new = [w for w in words if w not in self._known]
        self._known.update(zip(new, self._library.encode(new, num_threads=1)))
        self._characters += sum(map(len, new))


def _byte_sizes(codes: np.ndarray) -> np.ndarray:
    return 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000).astype(np.int64)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Token ids of each whole text, with the bytes of the text that each token covers.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are ignored.  Returns one
    row per row, repeated ones too: doc_id, ids, starts and ends (arrays of equal length; token i
    comes from the UTF-8 bytes starts[i] to ends[i]).  A null or empty text has no tokens.  Strings
    that name control pieces are ordinary text.  A worker holds about 40 times the size of the
    longest text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(shared.value)
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                rows = [encoder.encode(text or "") for text in texts.to_pylist()]
                edges = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in rows)]), pa.int32())
                lists = (pa.ListArray.from_arrays(edges, pa.array(np.concatenate(parts).astype(np.int32))) for parts in zip(*rows))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *lists], names=["doc_id", "ids", "starts", "ends"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    )


def decode(encoded: DataFrame, model: bytes, keep: list[str] | None = None) -> DataFrame:
    """The text of each row's ``ids``, as the library gives it: doc_id, the columns to ``keep``, text.

    Null ``ids`` give an empty text; an id that the model doesn't have is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            texts = pa.array([library.decode(row.values.to_pylist() if row.is_valid else []) for row in batch.column(0)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], schema=pa.schema([*list(batch.schema)[1:], pa.field("text", pa.string())]))

    rows = encoded.select("ids", "doc_id", *(keep or []))
    return rows.mapInArrow(run, StructType(rows.schema.fields[1:]).add("text", "string"))
