"""Drop lines that recur across documents, also where a few fields vary.

Lines are parsed by a tree of fixed depth: by their number of tokens, then by
their first ``LEADING`` tokens. Tokens that look like values (digits, addresses)
count as a wildcard from the start. Two kinds of templates recur:

* the same tokens throughout, in ``LEAST_TEXTS`` different texts or more;
* similar lines of one leaf, none of which recurs often enough as it stands. A
  leaf may hold many templates beside lines of other kinds. A template has fixed
  tokens in at least half of the places after the leading ones, and in half of
  all places; as many different texts must have a line that fits it.

The templates of a leaf are found by frequency: each line names its most common
tokens, as many as a template needs, and lines that name the same ones form a
group with a template. A line fits if it has enough of the template's fixed tokens.
Lines that fit a template leave the leaf, and the rest is counted anew
until no template is left, so that common values of one template do not hide another.

Copies of a whole document count as one text, so a copied document is not taken
for boilerplate. Lines of fewer than ``LEADING`` tokens, and lines that are mostly
wildcards such as rows of numbers, recur only if they are equal as written, digits
included. Blank lines are left alone.

Edge cases: a null text stays null; an empty text has no lines to drop; rows that
share a ``doc_id`` are treated each by its text; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import lookup, map_batches, stored
from turnstile.llm.words import HashedWords

LEADING = 3
LEAST_TEXTS = 20
# Share of a group's lines that must agree for a place to be fixed, and of places that must be fixed.
FIXED_SHARE, LEAST_FIXED = 0.8, 0.5
# A filter of texts has 64 bits in each slot: 2 MB in all.
FILTER_SLOTS = 2 ** 18
TEXTS_AT_ONCE = 500
WILDCARD = b"<*>"
# Leaf of the lines that can only recur as they stand.
NO_LEAF = 0


def generalised(token: bytes) -> bytes:
    """A wildcard for tokens with a digit, an ``@`` or ``://``; other tokens as they are."""
    return WILDCARD if b"@" in token or b"://" in token or any(48 <= c <= 57 for c in token) else token


class Lines(NamedTuple):
    """Lines with tokens of some texts, one after another; ``leaf``, ``line`` and ``fields`` are hashes."""

    text: np.ndarray
    number: np.ndarray
    leaf: np.ndarray
    line: np.ndarray
    least: np.ndarray  # fields that a template of the leaf needs
    fields: np.ndarray  # place and token of all lines; a line's begin at its ``start``
    start: np.ndarray
    may_be_fixed: np.ndarray  # fields after the leading ones that are no wildcards


def parse_lines(texts: list[bytes], hashed: HashedWords) -> Lines:
    """Place each line in the tree: the leaf comes from its length and leading tokens, the line from all tokens."""
    text, number, size, words = [], [], [], []
    for i, whole in enumerate(texts):
        for n, line in enumerate(whole.split(b"\n")):
            found = line.split()
            if found:
                text.append(i)
                number.append(n)
                size.append(len(found))
                words += found
    tokens, size = hashed.hashes(words), np.array(size, np.int64)
    start = np.cumsum(size) - size
    if not len(size):
        none = np.empty(0, np.int64)
        return Lines(none, none, tokens, tokens, none, tokens, start, none.astype(bool))
    wildcard = tokens == np.uint64(hashed[WILDCARD])
    n_fixed = np.add.reduceat((~wildcard).astype(np.int64), start)
    as_written = np.repeat((size < LEADING) | (n_fixed < LEAST_FIXED * size), size)
    for i in np.flatnonzero(wildcard & as_written).tolist():
        tokens[i] = xxhash.xxh3_64_intdigest(words[i])
    place = np.arange(len(tokens)) - np.repeat(start, size)
    odd = (2 * place + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
    mixed = (tokens ^ (tokens >> np.uint64(31))) * odd
    mixed ^= mixed >> np.uint64(29)
    length = size.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    leaf = np.add.reduceat(np.where(place < LEADING, mixed, np.uint64(0)), start) ^ length

    later = ~wildcard & (place >= LEADING)
    n_later = np.add.reduceat(later.astype(np.int64), start)
    least = np.maximum(np.ceil(LEAST_FIXED * (size - LEADING)), np.ceil(LEAST_FIXED * size) - (n_fixed - n_later))
    # With one place after the leading ones, or too few fixed tokens, no other line can be similar.
    leaf[(size < LEADING + 2) | (n_later < least)] = NO_LEAF
    return Lines(np.array(text), np.array(number), leaf, np.add.reduceat(mixed, start) ^ length,
                 least.astype(np.int64), mixed, start, later)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lines(docs: DataFrame) -> DataFrame:
    """``text_key, line_no, leaf, line`` of every line of every distinct text."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = HashedWords(generalised)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                lines = parse_lines(part.column("text").to_pylist(), hashed)
                yield pa.RecordBatch.from_arrays([
                    part.column("text_key").take(pa.array(lines.text)), pa.array(lines.number, pa.int32()),
                    _signed(lines.leaf), _signed(lines.line)], ["text_key", "line_no", "leaf", "line"])

    return map_batches(_texts(docs), parse, "text_key bigint, line_no int, leaf bigint, line bigint").distinct()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("text IS NOT NULL").select(
        F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))


def _perhaps_in(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` and a column ``perhaps``: whether ``text_key`` is among ``keys``, true for a few others by chance.

    The keys are marked in a filter of fixed size, which every task gets whole, so that texts need no
    shuffle to be told apart.
    """
    slot, bit = F.pmod("text_key", F.lit(FILTER_SLOTS)), F.pmod(F.shiftright("text_key", 32), F.lit(64)).cast("int")
    marked = keys.groupBy(slot.alias("slot")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("bits"))
    return rows.join(F.broadcast(stored(marked, "text-filter")), slot == F.col("slot"), "left") \
        .withColumn("perhaps", F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))).drop("slot", "bits")


def _with_fields(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``leaf, line, least, fields, texts`` of the ``wanted`` lines; fields that may be fixed only.

    Of all texts with a line, only the one that ``wanted`` names in ``text_key`` is parsed again.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = HashedWords(generalised)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                lines = parse_lines(batch.slice(start, TEXTS_AT_ONCE).column("text").to_pylist(), hashed)
                kept = np.flatnonzero(lines.leaf != NO_LEAF)
                kept = kept[np.unique(lines.line[kept], return_index=True)[1]]
                ends = np.append(lines.start, len(lines.fields))
                spans = [slice(ends[i], ends[i + 1]) for i in kept.tolist()]
                fields = [lines.fields[x][lines.may_be_fixed[x]].view(np.int64) for x in spans]
                yield pa.RecordBatch.from_arrays([
                    _signed(lines.line[kept]), pa.array(lines.least[kept], pa.int32()),
                    pa.array(fields, pa.list_(pa.int64()))], ["line", "least", "fields"])

    texts = _perhaps_in(_texts(docs), wanted).where("perhaps").select("text")
    return map_batches(texts, parse, "line bigint, least int, fields array<bigint>") \
        .join(wanted.select("leaf", "line", "texts"), "line").dropDuplicates(["line"])


def _common_fields(similar: DataFrame) -> DataFrame:
    """Lines with enough fields that ``LEAST_TEXTS`` texts of their leaf may share, the most common fields first."""
    fields = similar.select("leaf", "line", "least", "texts", F.explode("fields").alias("field"))
    common = stored(fields.groupBy("leaf", "field").agg(F.sum("texts").alias("n"))
                    .where(F.col("n") >= LEAST_TEXTS), "common-fields") \
        .select(F.col("leaf").alias("of"), F.col("field").alias("common"), "n")
    return (
        lookup(fields, common, (F.col("leaf") == F.col("of")) & (F.col("field") == F.col("common")), "inner")
        .groupBy("leaf", "line", "least", "texts")
        .agg(F.sort_array(F.collect_list(F.struct("n", "field")), asc=False)["field"].alias("fields"))
        .where(F.size("fields") >= F.col("least"))
    )


def _similar_lines(similar: DataFrame, lines: DataFrame) -> Iterator[DataFrame]:
    """``line``: hashes of the lines that fit a template of their leaf, one table for each round of counting."""
    while True:
        similar = stored(_common_fields(similar), "similar-lines")
        named = similar.withColumn("named", F.slice("fields", F.lit(1), F.col("least")))
        groups = stored(
            named.join(lines.select("line", "text_key"), "line").select("leaf", "named", "text_key").distinct()
            .groupBy("leaf", "named").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_TEXTS)
            .groupBy(F.col("leaf").alias("of"), F.col("named")[0]).agg(F.max(F.struct("n", "named"))["named"].alias("key"))
            .select("of", "key"), "similar-groups")
        if groups.isEmpty():
            return
        often = F.filter("counts", lambda x: x["n"] >= FIXED_SHARE * F.col("most"))
        templates = stored(
            lookup(named, groups, (F.col("leaf") == F.col("of")) & (F.col("named") == F.col("key")), "inner")
            .select("of", "key", F.explode("fields").alias("field"))
            .groupBy("of", "key", "field").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("of", "key").agg(F.max("n").alias("most"), F.collect_list(F.struct("n", "field")).alias("counts"))
            .groupBy("of").agg(F.collect_list(often["field"]).alias("templates")), "templates")
        fits = F.exists("templates", lambda t: F.size(F.array_intersect(t, "fields")) >= F.col("least"))
        fitting = stored(lookup(similar, templates, F.col("leaf") == F.col("of"), "inner").where(fits).select("line"),
                         "fitting-lines")
        yield fitting
        similar = similar.join(fitting, "line", "left_anti")


def recurring_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``line``: hashes of the lines that fit a template found in ``LEAST_TEXTS`` texts or more."""
    texts_with = lines.select("leaf", "line", "text_key").distinct().groupBy("leaf", "line").agg(
        F.count(F.lit(1)).alias("texts"), F.min("text_key").alias("text_key"))
    texts_with = stored(texts_with, "texts-with-line")
    found = texts_with.where(F.col("texts") >= LEAST_TEXTS).select("line")
    single = texts_with.where((F.col("texts") < LEAST_TEXTS) & (F.col("leaf") != NO_LEAF))
    leaves = stored(single.groupBy("leaf").agg(F.sum("texts").alias("n"))
                    .where(F.col("n") >= LEAST_TEXTS).select("leaf"), "shared-leaves")
    if leaves.isEmpty():
        return found
    wanted = stored(single.join(leaves, "leaf", "left_semi"), "lines-of-shared-leaves")
    similar = stored(_with_fields(docs, wanted), "leaf-lines")
    for fitting in _similar_lines(similar, lines):
        found = found.unionByName(fitting)
    return found


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: every document without the lines that recur across documents.

    Only texts that seem to have such lines are shuffled to meet the numbers of these lines.
    """
    lines = stored(_lines(docs), "lines")
    dropped = stored(lines.join(stored(recurring_lines(docs, lines), "recurring-lines"), "line", "left_semi")
                     .groupBy("text_key").agg(F.collect_set("line_no").alias("dropped")), "dropped-lines")
    texts = _perhaps_in(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")), dropped)
    split = F.split("text", "\n")
    kept = F.filter(split, lambda _, i: ~F.array_contains("dropped", i))
    n_lines = F.coalesce(F.size(split), F.lit(0)).alias("n_lines")
    whole = texts.where(~F.col("perhaps")).select("doc_id", "text", n_lines, F.lit(0).alias("n_dropped"))
    # Merged at every size: a table with one row for each affected text has no bound.
    return texts.where("perhaps").join(dropped.hint("merge"), "text_key", "left").select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        n_lines, F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).alias("n_dropped"),
    ).unionByName(whole)
