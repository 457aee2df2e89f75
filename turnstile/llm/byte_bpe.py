"""Byte-level BPE encoding and decoding by replaying all merges over a vocabulary.

A text is split by the tokenizer's pattern, and each match is encoded on its
own. Instead of encoding the same match again for every document, a task
collects the distinct matches of its part of the corpus and encodes them
together: an inverted index leads from each pair of neighbouring tokens to the
places where it stands in any word. Pairs are taken in rank order; every place
of a pair is merged, and only the pairs with its two neighbours are looked up
again. Encoded words are kept for the worker's next batches, up to a fixed number.

Edge cases: a null text counts as empty and has no ids; bytes of any script,
very long words and odd white space round-trip exactly; rows that share a
``doc_id`` are encoded each; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import map_batches

# Split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Encoded pieces that a Python worker keeps. Beyond it, the half met first stays: frequent pieces come early.
KEPT_PIECES = 200_000
# Texts encoded together.
TEXTS_AT_ONCE = 1_500


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their rank, from a file with a base64 token and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The rank file as arrays: ids of single bytes, and the rank to which a pair of ids merges."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes((i,))] for i in range(256)], np.int32)
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours; -1 where they do not merge (an id of -1 is no neighbour)."""
        keys = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.merged[at], -1)


def replay_merges(words: list[bytes], merges: Merges) -> list[bytes]:
    """Token ids of each word as little-endian unsigned 32-bit integers, all words encoded together.

    The words lie behind one another in one array of tokens, closed by -1. A
    merged token stays at its left place; ``after`` and ``before`` link the
    places still in use, and ``pair`` has the rank of the pair that begins at a
    place. A merge can bring about a better pair in the same word, so each word
    takes one merge at a time and its further places of the pair wait their turn.
    """
    if not words:
        return []
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word = np.repeat(np.arange(len(words), dtype=np.int32), lengths + 1)
    last = np.cumsum(lengths + 1) - 1
    token = np.full(len(word) + 1, -1, np.int32)  # one more, so that the first place has a closed one before it
    inside = np.ones(len(word), bool)
    inside[last] = False
    token[:-1][inside] = merges.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    after, before = np.arange(1, len(token) + 1, dtype=np.int32), np.arange(-1, len(token) - 1, dtype=np.int32)
    pair = np.full(len(token), -1, np.int32)
    pair[:-1] = merges.rank(token[:-1], token[1:])

    first = np.flatnonzero(pair >= 0)
    first = first[np.argsort(pair[first], kind="stable")]
    found, starts = np.unique(pair[first], return_index=True)
    places = {rank: at.tolist() for rank, at in zip(found.tolist(), np.split(first, starts[1:]), strict=False)}
    due = sorted(places)  # a sorted list is a heap

    while due:
        rank = heapq.heappop(due)
        left = np.array(places.pop(rank))
        left = left[pair[left] == rank]  # others were changed by a merge beside them
        if not len(left):
            continue
        left.sort()
        turn = np.ones(len(left), bool)
        turn[1:] = word[left[1:]] != word[left[:-1]]
        waiting = left[~turn].tolist()
        left = left[turn]
        right = after[left]
        behind, ahead = after[right], before[left]
        token[left], token[right], pair[right] = rank, -1, -1
        after[left], before[behind] = behind, left
        touched = np.concatenate((left, ahead))
        ranks = merges.rank(np.concatenate((token[left], token[ahead])), np.concatenate((token[behind], token[left])))
        pair[touched] = ranks
        fits = ranks >= 0
        for new, at in zip(ranks[fits].tolist() + [rank] * len(waiting), touched[fits].tolist() + waiting, strict=True):
            if new in places:
                places[new].append(at)
            else:
                places[new] = [at]
                heapq.heappush(due, new)

    used = token[:-1] >= 0
    ids = token[:-1][used].astype("<u4").tobytes()
    ends = (np.cumsum(np.bincount(word[used], minlength=len(words))) * 4).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class Encoder:
    """Encodes texts and remembers their pieces, as little-endian unsigned 32-bit ids.

    Texts are cut at single spaces, which is always a border between matches
    unless white space stands beside the space. A text with such spacing is
    split by the pattern as one string.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.merges = Merges(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pieces: dict[bytes, bytes | None] = {}

    def _encode_strings(self, strings: Iterable[str]) -> list[bytes]:
        """Split strings by the pattern and encode their distinct matches together."""
        matches = [[s] if s[1:].isalpha() and (s[0] == " " or s[0].isalpha()) else self.split(s) for s in strings]
        words = list(set().union(*matches))
        as_bytes = [w.encode() for w in words]
        whole = [self.merges.ranks.get(b) for b in as_bytes]
        merged = iter(replay_merges([b for b, r in zip(as_bytes, whole, strict=True) if r is None], self.merges))
        ids = {w: next(merged) if r is None else r.to_bytes(4, "little") for w, r in zip(words, whole, strict=True)}
        return [b"".join([ids[w] for w in found]) for found in matches]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text, given and returned as bytes."""
        if len(self.pieces) > KEPT_PIECES:
            self.pieces = dict(islice(self.pieces.items(), KEPT_PIECES // 2))
        # Pieces hold no space, so one at the end can mark a text's first piece,
        # the only one that has no space before it.
        cut = [[first + b" ", *rest] for first, *rest in (t.split(b" ") for t in texts)]
        new = list(set().union(*cut).difference(self.pieces))
        inner = [p.rstrip(b" ").decode() for p in new]
        strings = [s if p[-1:] == b" " else " " + s for p, s in zip(new, inner, strict=True)]
        clean = [bool(s) and not s[0].isspace() and not s[-1].isspace() for s in inner]
        ids = iter(self._encode_strings([s for s, ok in zip(strings, clean, strict=True) if ok]))
        self.pieces.update((p, next(ids) if ok else None) for p, ok in zip(new, clean, strict=True))
        out = [list(map(self.pieces.__getitem__, pieces)) for pieces in cut]
        spaced = [i for i, found in enumerate(out) if None in found]
        for i, whole in zip(spaced, self._encode_strings([texts[i].decode() for i in spaced]), strict=True):
            out[i] = [whole]
        return [b"".join(found) for found in out]


_encoders: dict[str, Encoder] = {}  # one per rank file and Python worker


def _encoded(batches: Iterator[pa.RecordBatch], name: str, ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    if name not in _encoders:
        _encoders[name] = Encoder(ranks.value)
    encoder = _encoders[name]
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(encoder.encode(part.column(1).to_pylist()), pa.binary())],
                ["doc_id", "token_ids"])


def _decoded(batches: Iterator[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    tokens = {rank: token for token, rank in ranks.value.items()}
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                     for ids in part.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                             [*part.schema.names, "decoded"])


def encode_documents(docs: DataFrame, rank_file: str, decoded: bool = False) -> DataFrame:
    """``doc_id, token_ids`` of every text; the ids are little-endian unsigned 32-bit integers in one binary.

    With ``decoded``, the same Python worker also turns the ids back into bytes, as ``decode_documents`` does.
    """
    name = os.path.abspath(rank_file)
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(rank_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _encoded(batches, name, ranks)
        return _decoded(found, ranks) if decoded else found

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return map_batches(texts, encode, f"doc_id {dict(docs.dtypes)['doc_id']}, token_ids binary"
                       + ", decoded binary" * decoded)


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for, to ``doc_id, token_ids``."""
    ranks = encoded.sparkSession.sparkContext.broadcast(load_ranks(rank_file))
    return map_batches(encoded.select("doc_id", "token_ids"), lambda batches: _decoded(batches, ranks),
                       f"doc_id {dict(encoded.dtypes)['doc_id']}, token_ids binary, decoded binary")
