"""Quality rules: basic counts, and how far a text departs from its language.

A reference for each language is summed over the whole corpus: how often each
class of characters occurs, and each of its most common words. A text's own
histograms are compared with them by the Jensen-Shannon distance (0 equal, 1
nothing in common), less what chance alone explains at the text's length. Texts
below a minimum length are judged by the basic counts only.

Edge cases: a null text has no words and fails the basic counts; a null language
is a language of its own; a language without enough text sets no standard; rows
that share a ``doc_id`` are judged each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import TABLE_SCHEMA, map_batches, summed_tables, table_rows
from turnstile.llm.words import HashedWords, ngram_hashes

# Basic counts.
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
LEAST_WORDS, MOST_REPEATED = 20, 30  # words, per cent of words
# Divergence from the language.
WORD_PLACES = 2 ** 14  # hashed places in which words are counted
COMMON_WORDS = 100
MOST_CHARACTER_DISTANCE, MOST_WORD_DISTANCE = 0.3, 0.22
LEAST_TO_COMPARE = 50  # words of a text
LEAST_REFERENCE = 2_000  # words of a language
TEXTS_AT_ONCE = 1_000

PUNCTUATION = b".,;:!?'\"()-"


def _character_classes() -> np.ndarray:
    """Class of each UTF-8 byte: small, capital, digit, space, punctuation, symbol, beyond ASCII; 7 is not counted."""
    classes = np.full(256, 5)
    for at, of in ((b"abcdefghijklmnopqrstuvwxyz", 0), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), (b"0123456789", 2),
                   (b" \t\n\r\v\f", 3), (PUNCTUATION, 4), (bytes(range(0xC0, 256)), 6), (bytes(range(0x80, 0xC0)), 7)):
        classes[list(at)] = of
    return classes


CLASSES = _character_classes()


def _plain(word: bytes) -> bytes:
    return word.strip(PUNCTUATION).lower()


def histograms(text: bytes, words: list[bytes], hashed: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """Characters by class, and the hashed place of each word; ``hashed`` hashes words without punctuation."""
    characters = np.bincount(CLASSES[np.frombuffer(text, np.uint8)], minlength=8)[:7]
    return characters, (hashed.hashes(words) % np.uint64(WORD_PLACES)).astype(np.int64)


def basic_counts(text: bytes, words: list[bytes], hashed: HashedWords) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in windows that occur more than once."""
    spaces = sum(map(text.count, (b" ", b"\t", b"\n", b"\r", b"\v", b"\f")))
    symbols = sum(text.count(bytes((s,))) for s in SYMBOLS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > WINDOW:
        windows = ngram_hashes(hashed.hashes(words), WINDOW)
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        if same.any():
            steps = np.zeros(len(words) + 1, np.int64)  # +1 where a repeated window begins, -1 behind its end
            starts = np.union1d(order[1:][same], order[:-1][same])
            np.add.at(steps, starts, 1)
            np.add.at(steps, starts + WINDOW, -1)
            repeated = int((np.cumsum(steps)[:-1] > 0).sum())
    return len(words), len(text.decode()) - spaces, symbols, len(lines) - len(set(lines)), repeated


def divergence(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance of a histogram of counts from a reference, corrected for the number of counts."""
    total = counts.sum()
    if not total or not reference.sum():
        return 0.0
    p, q = counts / total, reference / reference.sum()
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        bits = np.nansum(p * np.log2(p / m)) / 2 + np.nansum(q * np.log2(q / m)) / 2
    chance = (np.count_nonzero(m) - 1) / (8 * total * np.log(2))
    return float(np.sqrt(max(bits - chance, 0.0)))


def language_references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each language its character classes, the places of its common words, and their counts (the rest last)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, totals = HashedWords(_plain), {}
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
                    if lang not in totals:
                        totals[lang] = np.zeros(WORD_PLACES + 7, np.int64)
                    characters, places = histograms(text, text.split(), hashed)
                    totals[lang][:7] += characters
                    np.add.at(totals[lang], places + 7, 1)
        yield table_rows(totals)

    references = {}
    for lang, totals in summed_tables(map_batches(_texts(docs).select("lang", "text"), count, TABLE_SCHEMA)).items():
        words = totals[7:].astype(np.float64)
        if words.sum() >= LEAST_REFERENCE:
            common = np.argsort(-words, kind="stable")[:COMMON_WORDS]
            references[lang] = (totals[:7].astype(np.float64), common,
                                np.append(words[common], words.sum() - words[common].sum()))
    return references


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))


COLUMNS = {"doc_id": pa.int64(), "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(),
           "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(), "character_distance": pa.float64(),
           "word_distance": pa.float64()}


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, both distances, ``base_failed`` and ``kept``."""
    references = docs.sparkSession.sparkContext.broadcast(language_references(docs))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact, plain = HashedWords(), HashedWords(_plain)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = []
                for doc_id, lang, text in zip(*(c.to_pylist() for c in batch.slice(start, TEXTS_AT_ONCE).columns),
                                              strict=True):
                    words, distances = text.split(), (0.0, 0.0)
                    if lang in references.value and len(words) >= LEAST_TO_COMPARE:
                        characters, common, shares = references.value[lang]
                        own, places = histograms(text, words, plain)
                        places = np.bincount(places, minlength=WORD_PLACES)[common]
                        distances = (divergence(own, characters),
                                     divergence(np.append(places, len(words) - places.sum()), shares))
                    rows.append((doc_id, *basic_counts(text, words, exact), *distances))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(COLUMNS.values())], list(COLUMNS))

    schema = ", ".join(f"{name} {'double' if kind == pa.float64() else 'bigint'}" for name, kind in COLUMNS.items())
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    usual = (F.col("character_distance") <= MOST_CHARACTER_DISTANCE) & (F.col("word_distance") <= MOST_WORD_DISTANCE)
    return map_batches(_texts(docs), measure, schema).withColumn("base_failed", failed) \
        .withColumn("kept", ~F.col("base_failed") & usual)
