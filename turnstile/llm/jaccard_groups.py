"""Near-duplicate groups: an exact Jaccard join on word shingles by shared pieces of the sets.

A document is the set of its distinct runs of ``WORDS`` lower-cased words. Two
documents are linked when their sets have a Jaccard similarity of at least 0.8,
and linked documents form groups. Linked sets of sizes a and b differ in at most
(a + b) / 9 shingles. So:

1. Cut the range of shingle hashes into more pieces than that. Each shingle that
   differs spoils one piece, so linked sets have a piece with the same shingles.
   Pieces hold several shingles, which unrelated texts hardly ever share, however
   large the corpus. Only as many as may be spoiled, and one more, are listed: first
   those with most shingles that are not common in the corpus. A table of fixed size
   says which are common; a collision there costs time, never a link.
2. Sets with an equal piece are in one list. Let every set meet the leaders of a
   few of its lists, and compare the two. That takes a fixed number of comparisons
   for each set, also among thousands of near copies, and joins nearly everything
   that belongs together.
3. What is left are sets in the same list that are not yet connected. Their
   components are paired. The members of the larger one are dealt into blocks, and
   those of the smaller one visit each block and are compared there. So no link is
   missed, and no table of all pairs is made.

Before whole sets are compared, their sketches are: a bit tells whether an odd number
of shingles falls on its place. For each bit in which two sketches differ, there is a
shingle that only one of the sets has. So too many such bits rule a link out, and no
link is lost. That also spares most comparisons among many texts that are half alike.

Edge cases: a null text or one without words has an empty set and is linked with
nothing; a text with fewer words is one shingle; rows that share a ``doc_id`` are
compared each by its own text; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.frames import TABLE_SCHEMA, lookup, map_batches, stored, summed_tables, table_rows
from turnstile.llm.words import HashedWords, ngram_hashes
from turnstile.operators.components import connected_groups

WORDS = 5
# Size of the frequency table, and the parts in which it is summed.
TABLE_BITS, PARTS = 20, 64
# Sets up to this size are listed by single shingles. Above, the sizes are cut into levels, each
# reaching this many times as far as the one before, with one division into pieces for each.
SMALL, LEVEL_GROWTH = 30, 1.5
# Shingles in a piece, on average, for the largest sets of a level.
PIECE_SHINGLES = 3.6
# Size of the filter that says whose sets are computed again.
FILTER_BITS = 26
# 64-bit numbers in the sketch of a set.
SKETCH_LONGS = 16
# Lists in which each set meets the leader.
MEETINGS = 32
# Partners of one set that are compared in one task.
PARTNERS_AT_ONCE = 2_000
TEXTS_AT_ONCE = 1_000
# Members of a component that are held at once while others are compared with them.
BLOCK = 500


def shingle_set(text: bytes, words: HashedWords) -> np.ndarray:
    """Sorted distinct shingle hashes of a UTF-8 text."""
    hashes = words.hashes(text.lower().split())
    return np.unique(ngram_hashes(hashes, min(WORDS, len(hashes)))) if len(hashes) else hashes


def prefix_length(size: int) -> int:
    """Shingles of a set of ``size`` of which a set at least 80 % similar must share one."""
    return size - (4 * size + 4) // 5 + 1


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell on which places an odd number of shingles falls, as ``SKETCH_LONGS`` numbers."""
    places = 64 * SKETCH_LONGS
    counts = np.bincount((shingles % np.uint64(places)).astype(np.int64), minlength=places)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def may_link(all_a: Column, any_a: Column, size_a: Column, all_b: Column, any_b: Column, size_b: Column) -> Column:
    """Whether a set of a group ``a`` can be linked with one of ``b``.

    ``all`` has the bits that all sketches of the group have, ``any`` those that any has (for a single
    set, its sketch is both), and ``size`` is the largest set's.
    """
    differing = F.lit(0)
    for i in range(SKETCH_LONGS):
        differing += F.bit_count((all_a[i].bitwiseAND(F.bitwise_not(any_b[i]))).bitwiseOR(all_b[i].bitwiseAND(F.bitwise_not(any_a[i]))))
    return differing * 9 <= size_a + size_b


def sizes_fit(a: Column, b: Column) -> Column:
    return F.least(a, b) * 5 >= F.greatest(a, b) * 4


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), text_key(text).alias("text_key"))


def text_key(text: Column) -> Column:
    """128-bit digest that tells the rows of one ``doc_id`` apart."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("").cast("binary"))))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The rows of each batch, some at a time, and the shingle sets of their texts."""
    words = HashedWords()
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            rows = batch.slice(start, TEXTS_AT_ONCE)
            yield rows, [shingle_set(t.as_py(), words) for t in rows.column("text")]


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Which of ``2 ** TABLE_BITS`` hashed places hold far more documents' shingles than the average, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 ** TABLE_BITS, np.int64)
        for _, sets in _sets(batches):
            if sets:
                totals += np.bincount(_table_place(np.concatenate(sets)), minlength=2 ** TABLE_BITS)
        yield table_rows({str(i): part for i, part in enumerate(np.split(totals, PARTS))})

    parts = summed_tables(map_batches(_texts(docs), count, TABLE_SCHEMA))
    empty = np.zeros(2 ** TABLE_BITS // PARTS, np.uint64)
    totals = np.concatenate([parts.get(str(i), empty) for i in range(PARTS)])
    return totals > 2 * totals.mean() + 20


def _table_place(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(2 ** TABLE_BITS - 1)).astype(np.int64)


def set_number(shingles: np.ndarray) -> int:
    """64-bit digest that stands for a set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2 ** 63


def level_tops(size: int) -> list[int]:
    """Largest sizes of the levels in which a set of ``size`` may have the larger partner or be the larger one."""
    top, tops = SMALL, []
    while not tops or top_before < size * 5 // 4:
        if size <= top:
            tops.append(top)
        top_before, top = top, int(top * LEVEL_GROWTH)
    return tops


def listed_pieces(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Digests of pieces of a sorted set, of which every set at least 80 % similar has one too."""
    size, found = len(shingles), []
    rare = ~common[_table_place(shingles)]
    for top in level_tops(size) if size else []:
        if top == SMALL:
            found.append(shingles[np.argsort(~rare, kind="stable")[:prefix_length(size)]])
            continue
        n_pieces = int(top / PIECE_SHINGLES)
        spoiled = (size + min(size * 5 // 4, top)) // 9
        piece = ((shingles >> np.uint64(32)) * np.uint64(n_pieces)) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
        digests, counts = np.add.reduceat(shingles, starts), np.diff(np.r_[starts, size])
        n_rare = np.add.reduceat(rare.astype(np.int64), starts)
        found.append(digests[np.lexsort((digests, -counts, -n_rare))[:spoiled + 1]])
        if len(starts) <= spoiled:  # empty pieces come last, and can be equal too
            empty = np.setdiff1d(np.arange(n_pieces, dtype=np.uint64), piece)[:spoiled + 1 - len(starts)]
            found.append((empty + np.uint64(n_pieces << 32)) * np.uint64(0x9E3779B97F4A7C15))
    return np.unique(np.concatenate(found)) if found else shingles


def describe_sets(docs: DataFrame, common: Broadcast) -> DataFrame:
    """``doc_id, text_key, size, set_no, pieces`` of every document; a task lists the pieces of equal sets once."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for rows, sets in _sets(batches):
            numbers, pieces = [set_number(s) for s in sets], []
            for number, s in zip(numbers, sets, strict=True):
                pieces.append(None if number in seen else listed_pieces(s, common.value).view(np.int64))
                seen.add(number)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), rows.column("text_key"), pa.array([len(s) for s in sets], pa.int32()),
                pa.array(numbers, pa.int64()), pa.array(pieces, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "size", "set_no", "pieces"])

    return map_batches(_texts(docs), describe, "doc_id bigint, text_key binary, size int, set_no bigint, pieces array<bigint>")


def load_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_no, size, sketch, shingles`` for at least the sets of the documents whose ``doc_id`` is in ``wanted``."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(2 ** FILTER_BITS))
    bits = wanted.groupBy(F.floor(place / 8).cast("int").alias("byte")).agg(
        F.bit_or(F.pow(F.lit(2), place % 8).cast("int")).alias("bits")).toArrow()
    chosen = np.zeros(2 ** FILTER_BITS // 8, np.uint8)
    chosen[bits.column("byte").to_numpy()] = bits.column("bits").to_numpy()
    chosen = docs.sparkSession.sparkContext.broadcast(chosen)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def maybe_wanted(batch: pa.RecordBatch) -> pa.RecordBatch:
            at = batch.column("place").to_numpy()
            keep = (chosen.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1
            return batch.filter(pa.array(keep.astype(bool))).select(["doc_id", "text"])

        seen = set()
        for _, sets in _sets(map(maybe_wanted, batches)):
            new = {n: s for s in sets if len(s) and (n := set_number(s)) not in seen}
            seen.update(new)
            yield pa.RecordBatch.from_arrays([
                pa.array(new, pa.int64()), pa.array([len(s) for s in new.values()], pa.int32()),
                pa.array([sketch(s) for s in new.values()], pa.list_(pa.int64())),
                pa.array([s.tobytes() for s in new.values()], pa.binary())], ["set_no", "size", "sketch", "shingles"])

    return map_batches(_texts(docs).withColumn("place", place), shingles,
                       "set_no bigint, size int, sketch array<bigint>, shingles binary")


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets are at least 80 % similar."""
    if min(len(a), len(b)) * 5 < max(len(a), len(b)) * 4:
        return False
    shared = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
    return 100 * shared >= 80 * (len(a) + len(b) - shared)


def _link_rows(linked: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in linked], pa.int64()) for i in (0, 1)], ["a", "b"])


def with_shingles(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """``rows`` with the shingles of their ``set_no``; the sets, which are far larger, stay in place while the rows are few."""
    return lookup(sets.select("set_no", "shingles"), stored(rows, "comparisons"), "set_no", "inner")


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the distinct pairs ``a, b`` of set numbers that are at least 80 % similar."""
    crowd = Window.partitionBy("a")
    pairs = pairs.withColumn("part", F.pmod(
        F.xxhash64("b"), F.ceil(F.count(F.lit(1)).over(crowd) / PARTNERS_AT_ONCE)).cast("int"))
    first = pairs.select("a", "part", F.lit(None).cast("bigint").alias("b"), F.col("a").alias("set_no")).distinct()
    others = pairs.select("a", "part", "b", F.col("b").alias("set_no"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = None
        for batch in batches:
            linked = []
            for a, _, b, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shingles = np.frombuffer(shingles, np.uint64)
                if b is None:
                    mine = shingles  # sorts before its partners
                    continue
                if similar(mine, shingles):
                    linked.append((a, b))
            yield _link_rows(linked)

    in_order = with_shingles(first.unionByName(others), sets).select("a", "part", "b", "shingles").repartition("a", "part").sortWithinPartitions("a", "part", F.col("b"))
    return map_batches(in_order, compare, "a bigint, b bigint")


def fewer_links(links: DataFrame) -> DataFrame:
    """Distinct links ``a, b``, smaller number first, that connect the same sets as ``links``.

    The smaller partners of each set are linked with the smallest of them instead. Near
    copies have the same partners, so that most of their links become equal.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    smallest = links.groupBy("b").agg(F.min("a").alias("first"))
    return links.join(smallest, "b").select("first", F.explode(F.array("a", "b")).alias("other")) \
        .where("first < other").distinct().select(F.col("first").alias("a"), F.col("other").alias("b"))


def _components(links: DataFrame) -> DataFrame:
    """``set_no, component`` for all sets with a link."""
    links = fewer_links(links)
    both = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    return connected_groups(both).select(F.col("node").alias("set_no"), F.col("label").alias("component"))


def possible_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those distinct pairs ``a, b``, smaller number first, whose sizes and sketches allow a similarity of 0.8."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_no").alias(name), F.col("size").alias(f"{name}_size"), F.col("sketch").alias(f"{name}_sketch"))

    a, b = F.col("a_sketch"), F.col("b_sketch")
    return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct() \
        .join(side("a"), "a").join(side("b"), "b") \
        .where(sizes_fit(F.col("a_size"), F.col("b_size")) & may_link(a, a, F.col("a_size"), b, b, F.col("b_size"))) \
        .select("a", "b")


def shared_lists(described: DataFrame) -> DataFrame:
    """``piece, set_no, leader``: the sets that have a piece in common, each list of sets once."""
    in_list = Window.partitionBy("piece")
    lists = stored(
        described.select("set_no", F.explode("pieces").alias("piece"))
        .withColumn("first", F.min("set_no").over(in_list)).withColumn("last", F.max("set_no").over(in_list))
        .where("first < last").select("piece", "set_no", "first").distinct()
        .withColumn("leader", F.min_by("set_no", F.xxhash64("piece", "set_no")).over(in_list))
        .withColumn("sharing", F.count(F.lit(1)).over(in_list))
        .withColumn("list_key", F.bit_xor(F.xxhash64("set_no")).over(in_list)), "shared-pieces")
    # Near copies have many pieces in common. One of those with the same list stands for all.
    one = lists.where("set_no = first").groupBy("list_key", "sharing", "first").agg(F.min("piece").alias("piece"))
    return stored(lists.join(one.select("piece"), "piece", "left_semi").select("piece", "set_no", "leader"), "distinct-lists")


def _component_pairs(entries: DataFrame) -> DataFrame:
    """``component, other``: components with a common list that may hold linked sets."""
    def bits(of) -> Column:
        return F.array(*[of(F.col("sketch")[i]) for i in range(SKETCH_LONGS)])

    heads = entries.groupBy("piece", "component").agg(
        F.min("size").alias("least"), F.max("size").alias("most"), bits(F.bit_and).alias("all"), bits(F.bit_or).alias("any"))
    left, right = heads.alias("l"), heads.alias("r")
    return left.join(right, (F.col("l.piece") == F.col("r.piece"))
                     & (F.col("l.component") < F.col("r.component"))
                     & (F.col("l.least") * 4 <= F.col("r.most") * 5) & (F.col("r.least") * 4 <= F.col("l.most") * 5)
                     & may_link(*[F.col(f"{side}.{name}") for side in "lr" for name in ("all", "any", "most")])) \
        .select(F.col("l.component").alias("component"), F.col("r.component").alias("other")).distinct()


def links_between(pairs: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a, b`` between the members (``component, set_no``) of the paired components ``component, other``."""
    blocks = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.join(blocks, "component").join(blocks.withColumnsRenamed({"component": "other", "n": "m"}), "other")
    larger = F.col("n") >= F.col("m")
    pairs = pairs.select(F.when(larger, F.col("component")).otherwise(F.col("other")).alias("host"),
                         F.when(larger, F.col("other")).otherwise(F.col("component")).alias("component"),
                         F.ceil(F.greatest("n", "m") / BLOCK).cast("int").alias("n_blocks"))
    hosts = pairs.select("host", "n_blocks").distinct().join(members.withColumnRenamed("component", "host"), "host") \
        .select("host", F.pmod(F.xxhash64("set_no"), "n_blocks").cast("int").alias("block"), F.lit(False).alias("visits"), "set_no")
    guests = pairs.join(members, "component").select(
        "host", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"), F.lit(True).alias("visits"), "set_no")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held = None, []
        for batch in batches:
            linked = []
            for host, block, visits, number, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shingles = np.frombuffer(shingles, np.uint64)
                if here != (host, block):
                    here, held = (host, block), []
                if not visits:  # sorts before the visitors
                    held.append((number, shingles))
                    continue
                linked += [(other, number) for other, s in held if similar(s, shingles)]
            yield _link_rows(linked)

    in_order = with_shingles(hosts.unionByName(guests), sets) \
        .select("host", "block", "visits", "set_no", "shingles") \
        .repartition("host", "block").sortWithinPartitions("host", "block", "visits")
    return map_batches(in_order, compare, "a bigint, b bigint")


def linked_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, size, component`` of every document; ``component`` numbers its group, null for an empty set."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))
    described = stored(describe_sets(docs, common), "shingle-sets")
    lists = shared_lists(described)
    wanted = described.join(lists.select("set_no").distinct(), "set_no", "left_semi") \
        .groupBy("set_no").agg(F.min("doc_id").alias("doc_id"))
    sets = stored(load_sets(docs, wanted), "wanted-sets")

    # Similar sets mostly choose the same lists, as all take theirs in one order.
    turn = F.row_number().over(Window.partitionBy("set_no").orderBy(F.xxhash64("piece")))
    meetings = lists.withColumn("turn", turn).where(F.col("turn") <= MEETINGS)
    compared = stored(possible_pairs(meetings.select(F.col("leader").alias("a"), F.col("set_no").alias("b")), sets), "leader-pairs")
    links = stored(verify(compared, sets), "leader-links")

    # Sets that share a piece but are not connected yet.
    in_list = Window.partitionBy("piece")
    component = F.coalesce("component", "set_no")
    entries = stored(
        lists.join(_components(links), "set_no", "left").select("piece", "set_no", component.alias("component"))
        .withColumn("x", F.min("component").over(in_list)).withColumn("y", F.max("component").over(in_list))
        .where("x < y").drop("x", "y").join(sets.select("set_no", "size", "sketch").dropDuplicates(["set_no"]), "set_no"),
        "open-entries")
    pairs = stored(_component_pairs(entries), "component-pairs")
    members = entries.select("component", "set_no").distinct()
    links = stored(links.unionByName(links_between(pairs, members, sets)), "all-links")

    return described.select("doc_id", "text_key", "size", "set_no").join(_components(links), "set_no", "left").select(
        "doc_id", "text_key", "size", F.when(F.col("size") > 0, component).alias("component"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``, the smallest ``doc_id`` of its group."""
    rows = linked_rows(docs)
    smallest = rows.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "component", "left").select(
        "doc_id", F.col("size").cast("bigint").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of ``docs``, that with the smallest ``doc_id``, with all its columns.

    Rows that share an id are judged each by its own text; those that share the text
    too stay or go together. A missing id ranks last, and rows without words stay.
    """
    rows = stored(linked_rows(docs).where(F.col("component").isNotNull()), "linked-rows")
    this = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = rows.groupBy("component").agg(F.min(this).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    gone = stored(rows.join(first, "component").where(this != F.col("first"))
                  .select(F.col("doc_id").alias("gone"), F.col("text_key").alias("gone_key")), "near-copies")
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"),
                        text_key(F.col("text").cast("binary")).alias("own_key"))
    return keyed.join(gone, (F.col("own_key") == F.col("gone_key")) & F.col("own_id").eqNullSafe(F.col("gone")), "left_anti") \
        .select("row.*")
