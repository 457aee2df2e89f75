"""Token ids as a compressed binary store, in ascending order of ``doc_id``.

The ids of all documents form one long sequence. It is cut into blocks of a
fixed number of ids; a block is transposed into planes (all lowest bytes, then
all next bytes and so on, or the same by bits), so that the nearly constant high
planes shrink to nothing, and each plane is compressed with Zstandard.

A store is a folder of two Parquet tables. ``segments`` has one row for a run of
whole documents (``part, segment, doc_ids, doc_tokens, n_ids, blocks``); its
planes are the store's bytes. ``index`` says where each block begins in the
whole sequence (``part, segment, block, start, n_ids``), so that a reader finds
any id without opening the blocks before it.

Edge cases: a null text is an empty document, which still has its end id; rows
that share a ``doc_id`` follow one another; an empty table gives an empty store.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from turnstile.llm.frames import map_batches

BLOCK_IDS = 65_536
# A segment ends with the document that brings it to this many ids.
SEGMENT_IDS = 8 * BLOCK_IDS
# Encoded words, and encoded pieces of words, that a Python worker keeps.
KEPT_WORDS = 250_000
COMPRESSION_LEVEL = 3
TEXTS_AT_ONCE = 1_000
# Words handed to the tokenizer at once; its results take far more memory than the ids kept from them.
WORDS_AT_ONCE = 5_000

SEGMENTS = ("part int, segment int, doc_ids array<bigint>, doc_tokens array<bigint>, n_ids bigint, "
            "blocks array<struct<n_ids: int, planes: array<binary>>>")
_arrow_segments = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("n_ids", pa.int64()),
    ("blocks", pa.list_(pa.struct([("n_ids", pa.int32()), ("planes", pa.list_(pa.binary()))])))])


def to_planes(ids: np.ndarray, planes: str = "byte") -> list[bytes]:
    """The ids' 4 byte planes or 32 bit planes, lowest first."""
    bytes_ = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if planes == "byte":
        return [np.ascontiguousarray(p).tobytes() for p in bytes_.T]
    bits = np.unpackbits(bytes_, axis=1, bitorder="little")
    return [np.packbits(p).tobytes() for p in bits.T]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    if len(planes) == 4:
        bytes_ = np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1)
    else:
        bits = np.stack([np.unpackbits(np.frombuffer(p, np.uint8), count=n_ids) for p in planes], axis=1)
        bytes_ = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(bytes_).view("<u4").reshape(-1)


def _halved(table: dict) -> dict:
    """``table``, or the half met first if it has outgrown its bound: what is frequent comes early."""
    return dict(islice(table.items(), KEPT_WORDS // 2)) if len(table) > KEPT_WORDS else table


class PieceCutter:
    """The pieces that a tokenizer cuts plain words into before its model sees them.

    Covers tokenizers that lower-case a text, cut it by a pattern and spell the
    bytes of each piece in a fixed alphabet. Most of their time goes into these
    steps, which are much quicker for many lone words of Latin letters and symbols
    at once: they have no white space to replace and no accents to compose.
    ``covers`` tells whether a tokenizer is of this kind.
    """

    STEPS = (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"])
    PLAIN = regex.compile(r"(?m)^[!-~\u00a1-\u024f]+$")

    def __init__(self, settings: dict):
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.cut = regex.compile(f"{pattern}|\n").findall
        self.special = [t["content"].lower() for t in settings["added_tokens"]]
        alphabet = sorted(ByteLevel.alphabet())
        spare = iter(c for c in alphabet if ord(c) > 255)
        self.spelling = {b: chr(b) if chr(b) in alphabet else next(spare) for b in range(256)}

    @classmethod
    def covers(cls, settings: dict) -> bool:
        normal, cuts = settings["normalizer"] or {}, settings["pre_tokenizer"] or {}
        steps = [s["type"] for s in normal.get("normalizers", [])], [s["type"] for s in cuts.get("pretokenizers", [])]
        if steps != cls.STEPS or settings["model"]["type"] != "BPE":
            return False
        space, (split, spell) = normal["normalizers"][1], cuts["pretokenizers"]
        return (space["pattern"] == {"Regex": r"\s+"} and "Regex" in split["pattern"] and split["behavior"] == "Removed"
                and split["invert"] and not spell["add_prefix_space"] and not spell["use_regex"])

    def pieces(self, words: list[bytes]) -> tuple[list[str], list[str]]:
        """The plain ones of ``words``, and the pieces of all of these in order, with a line feed after each word."""
        text = b"\n".join(words).decode()
        plain, low = self.PLAIN.findall(text), text.lower()
        if any(t in low for t in self.special):
            plain = [w for w in plain if not any(t in w.lower() for t in self.special)]
        return plain, self.cut("".join(f"{w}\n" for w in plain).lower())

    def spelled(self, piece: str) -> str:
        """The piece as the tokenizer's model knows it."""
        return piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.spelling)


class WordEncoder:
    """Ids of texts by a ``tokenizers`` file whose tokens never span white space.

    Such a tokenizer gives a text the ids of its words one after another, so
    each distinct word is encoded once and remembered, and so are the pieces of
    words where the tokenizer's way of cutting them is known.
    """

    WORD_END = 2 ** 32 - 1  # stands between the ids of two words; no token has this id

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        settings = json.loads(tokenizer)
        self.cutter = PieceCutter(settings) if PieceCutter.covers(settings) else None
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        self.words, self.pieces = _halved(self.words), _halved(self.pieces)
        cut = [t.split() for t in texts]
        new = set().union(*cut).difference(self.words)
        if self.cutter:
            new.difference_update(self._encode_plain(list(new)))
        new = list(new)
        for start in range(0, len(new), WORDS_AT_ONCE):
            words = new[start:start + WORDS_AT_ONCE]
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
            self.words.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(words, encoded, strict=True))
        return [b"".join(map(self.words.__getitem__, words)) for words in cut]

    def _encode_plain(self, words: list[bytes]) -> list[bytes]:
        """Remember the ids of the plain ones of ``words``, put together from those of their pieces; return these words."""
        plain, pieces = self.cutter.pieces(words)
        self.pieces["\n"] = self.WORD_END.to_bytes(4, "little")
        for piece in set(pieces).difference(self.pieces):
            tokens = self.model.tokenize(self.cutter.spelled(piece))
            self.pieces[piece] = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        ids = b"".join(map(self.pieces.__getitem__, pieces))
        ends = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == self.WORD_END)).tolist()
        known = [w.encode() for w in plain]
        self.words.update((w, ids[a:b]) for w, a, b in zip(known, [0, *(e + 4 for e in ends)], ends))
        return known


_encoders: dict[str, WordEncoder] = {}  # one per tokenizer and Python worker


def _segment(part: int, number: int, docs: list[tuple[int | None, bytes]], planes: str) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(x for _, x in docs), "<u4")
    pack = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL).compress
    blocks = [{"n_ids": len(block), "planes": [pack(p) for p in to_planes(block, planes)]}
              for block in np.split(ids, range(BLOCK_IDS, len(ids), BLOCK_IDS))]
    return pa.RecordBatch.from_pylist([{
        "part": part, "segment": number, "doc_ids": [d for d, _ in docs],
        "doc_tokens": [len(x) // 4 for _, x in docs], "n_ids": len(ids), "blocks": blocks}], _arrow_segments)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, planes: str = "byte") -> None:
    """Encode every text, append ``end_id`` to each document, and write a new store to ``path``."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, n_bytes = TaskContext.get().partitionId(), 0, [], 0
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = WordEncoder(tokenizer.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                doc_ids, texts = (c.to_pylist() for c in batch.slice(start, TEXTS_AT_ONCE).columns)
                for doc_id, ids in zip(doc_ids, _encoders[tokenizer_file].encode(texts), strict=True):
                    held.append((doc_id, ids + end))
                    n_bytes += len(ids) + 4
                    if n_bytes >= 4 * SEGMENT_IDS:
                        yield _segment(part, number, held, planes)
                        number, held, n_bytes = number + 1, [], 0
        if held:
            yield _segment(part, number, held, planes)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    in_order = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.crc32("text"))
    map_batches(in_order, segments, SEGMENTS).write.option("compression", "none").parquet(f"{path}/segments")

    written = spark.read.schema(SEGMENTS).parquet(f"{path}/segments")
    before = Window.partitionBy("part", "segment").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    (written.join(segment_starts(written), ["part", "segment"])
     .select("part", "segment", "segment_start", F.posexplode("blocks.n_ids").alias("block", "n_ids"))
     .select("part", "segment", "block",
             (F.col("segment_start") + F.coalesce(F.sum("n_ids").over(before), F.lit(0))).alias("start"), "n_ids")
     .write.parquet(f"{path}/index"))


def segment_starts(segments: DataFrame) -> DataFrame:
    """``part, segment, segment_start``: the ids of all segments before each one.

    Only the totals of the parts, one row for each writing task, are summed in one place.
    """
    earlier = (Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(*earlier)
    return segments.select("part", "segment", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("n")) \
        .join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("n")).alias("segment_start"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, token_ids`` of every document of a store.

    ``start`` is the number of ids before the document; ``token_ids`` are
    little-endian unsigned 32-bit integers in one binary.
    """
    index = spark.read.parquet(f"{path}/index").where("block = 0").select("part", "segment", "start")
    segments = spark.read.schema(SEGMENTS).parquet(f"{path}/segments")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in range(batch.num_rows):
                part, segment, doc_ids, n_tokens, _, blocks = (c[row].as_py() for c in batch.columns)
                ids = b"".join(from_planes([plain(p) for p in b["planes"]], b["n_ids"]).tobytes() for b in blocks)
                ends = np.cumsum(n_tokens).tolist()
                starts = [0, *ends[:-1]]
                n = len(doc_ids)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part] * n, pa.int32()), pa.array([segment] * n, pa.int32()),
                    pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ], ["part", "segment", "doc_id", "offset", "token_ids"])

    documents = map_batches(
        segments, unpack, "part int, segment int, doc_id bigint, offset bigint, token_ids binary")
    return documents.join(F.broadcast(index) if index.count() <= 100_000 else index, ["part", "segment"]).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "token_ids")
