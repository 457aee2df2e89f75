"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with a smallest period q (words q apart are equal) that
is at least ``LEAST_WORDS`` and ``LEAST_ROUNDS`` periods long and that no neighbouring
word extends. A run of period p covers a place of any grid of its length less p, so
for each p only the places of such a grid are tried: about n log n for all periods of
n words. From a place i, the words that follow i and i + p alike, and those that
precede them alike, give the run.

How far two places agree is found with a difference cover: places whose number modulo
``COVER_PERIOD`` is in ``COVER``. From any two places, some equal and small number of
words leads to two covered ones. Those few words are compared; if they agree, a range
minimum over the sorted suffixes of the covered places gives the rest. Most pairs
differ at once, so the suffixes are sorted only for texts that need them.

Edge cases: a null text or one without words has no runs and collapses to an empty
text; a text of any length is searched whole; rows are judged each by its own text, so
repeated rows and ids make no difference; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import map_batches

LEAST_WORDS, LEAST_ROUNDS = 24, 3
# Every difference modulo 13 lies between two of these four places.
COVER, COVER_PERIOD = (0, 1, 3, 9), 13
# Pairs of places that are tried at once.
PAIRS_AT_ONCE = 500_000
TEXTS_AT_ONCE = 1_000

_covered = np.isin(np.arange(2 * COVER_PERIOD) % COVER_PERIOD, COVER)
# Words from places of two given remainders to the next two covered ones.
_to_cover = np.array([[int(np.argmax(_covered[a:a + COVER_PERIOD] & _covered[b:b + COVER_PERIOD]))
                       for b in range(COVER_PERIOD)] for a in range(COVER_PERIOD)])


def _places(order: np.ndarray, differs: np.ndarray) -> np.ndarray:
    """Rank of each entry from its order and where neighbours in that order differ; equal entries share one."""
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.concatenate([[1], 1 + np.cumsum(differs)])
    return ranks


class CommonExtensions:
    """Answers how many words two places of a sequence of word numbers have in common from there on."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @cached_property
    def samples(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Covered places' numbers, their ranks among the covered suffixes, and minima of neighbours' common words."""
        words, at = self.words, np.flatnonzero(np.isin(np.arange(len(self.words)) % COVER_PERIOD, COVER))
        number = np.full(len(words) + 1, -1)
        number[at] = np.arange(len(at))
        padded = np.concatenate([words, np.zeros(COVER_PERIOD, words.dtype)])
        blocks = np.stack([padded[at + k] for k in range(COVER_PERIOD)])
        order = np.lexsort(blocks[::-1])
        ranks = [_places(order, (blocks[:, order[1:]] != blocks[:, order[:-1]]).any(0))]
        # A covered place stays covered after whole periods, so ranks of 2, 4, 8... blocks follow from halves.
        step = COVER_PERIOD
        while ranks[-1].max(initial=0) < len(at):
            later = np.append(ranks[-1], 0)[number[np.minimum(at + step, len(words))]]
            key = ranks[-1] * (len(at) + 1) + later
            order = np.argsort(key, kind="stable")
            ranks.append(_places(order, np.diff(key[order]) > 0))
            step *= 2
        a, b, common = at[order[:-1]], at[order[1:]], np.zeros(max(len(at) - 1, 0), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            x, y = (number[np.minimum(p + common, len(words))] for p in (a, b))
            rank = np.append(ranks[level], 0)
            common += (COVER_PERIOD << level) * ((x >= 0) & (y >= 0) & (rank[x] == rank[y]))
        common += self._compare(a + common, b + common, np.full(len(a), COVER_PERIOD))
        minima = [common]
        while 2 << (len(minima) - 1) <= len(common):
            half = 1 << (len(minima) - 1)
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
        return number, ranks[-1], minima

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, up to ``most`` and the end."""
        common, left = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(COVER_PERIOD):
            left = left[(most[left] > k) & (np.maximum(a[left], b[left]) + k < len(self.words))]
            left = left[self.words[a[left] + k] == self.words[b[left] + k]]
            if not len(left):
                break
            common[left] += 1
        return common

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that follow the different places ``a`` and ``b`` alike, pair by pair."""
        ahead = _to_cover[a % COVER_PERIOD, b % COVER_PERIOD]
        found = self._compare(a, b, ahead)
        met = np.flatnonzero((found == ahead) & (np.maximum(a, b) + ahead < len(self.words)))
        if len(met):
            number, ranks, minima = self.samples
            x, y = (ranks[number[p[met] + ahead[met]]] - 1 for p in (a, b))
            low, high = np.minimum(x, y), np.maximum(x, y)
            level = np.frexp(high - low)[1] - 1
            for k in np.unique(level):
                of = level == k
                found[met[of]] += np.minimum(minima[k][low[of]], minima[k][high[of] - (1 << k)])
        return found


def grid(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places to try and their periods, in pieces: every run of ``n`` words covers one with its period."""
    periods = np.arange(1, n // LEAST_ROUNDS + 1)
    steps = np.maximum(LEAST_WORDS, LEAST_ROUNDS * periods) - periods
    counts = -(-(n - periods) // steps)
    ends, start = np.cumsum(counts), 0
    while start < len(periods):
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + PAIRS_AT_ONCE)), start + 1)
        part = counts[start:end]
        nth = np.arange(part.sum()) - np.repeat(ends[start:end] - part - before, part)
        yield nth * np.repeat(steps[start:end], part), np.repeat(periods[start:end], part)
        start = end


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in a sequence of positive word numbers, by start and period."""
    n, found = len(words), {}
    if n < LEAST_WORDS:
        return []
    ahead, behind = CommonExtensions(words), CommonExtensions(words[::-1])
    for places, periods in grid(n):
        same = words[places] == words[places + periods]
        places, periods = places[same], periods[same]
        after = ahead.common(places, places + periods)
        before = np.zeros(len(places), np.int64)
        inner = np.flatnonzero(places)
        before[inner] = behind.common(n - places[inner], n - places[inner] - periods[inner])
        length = before + after + periods
        runs = length >= np.maximum(LEAST_WORDS, LEAST_ROUNDS * periods)
        for start, size, period in zip(*(x[runs].tolist() for x in (places - before, length, periods)), strict=True):
            # Multiples of a run's period give the same stretch; periods come in ascending order.
            found.setdefault((start, size), period)
    return sorted((start, size, period) for (start, size), period in found.items())


def collapse(words: list[bytes]) -> tuple[list[tuple[int, int, int]], bytes]:
    """Runs of a text's words, and the words that stay when each run keeps only its first period."""
    numbers = {w: i for i, w in enumerate(set(words), 1)}
    runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    if runs:
        inside = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            inside[start + period] += 1
            inside[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(inside[:-1]) == 0)]
    return runs, b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` of every document; a run is ``start, length, period`` in words from 0."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids, texts = batch.slice(start, TEXTS_AT_ONCE).columns
                runs, collapsed = zip(*(collapse(t.as_py().split()) for t in texts), strict=True)
                runs = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in rs] for rs in runs]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.binary())],
                    ["doc_id", "runs", "collapsed"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = map_batches(texts, search, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
                                       "collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def most_repeated(runs: Column) -> Column:
    """The run with the most rounds, as an exact fraction; then the earliest, then the shortest period."""
    def before(a: Column, b: Column) -> Column:
        x, y = a["length"] * b["period"], b["length"] * a["period"]
        return (F.when(x > y, -1).when(x < y, 1).when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1)
                .otherwise(F.sign(a["period"] - b["period"]).cast("int")))

    return F.get(F.array_sort(runs, before), F.lit(0))
