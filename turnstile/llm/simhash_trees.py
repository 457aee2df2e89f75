"""Near-duplicate groups by SimHash fingerprints, searched with BK-trees.

A text's fingerprint has a bit set where more than half of its shingles' hashes
have it. Two fingerprints are linked when at most ``RADIUS`` bits differ, and linked
documents form groups. Steps:

1. Fingerprint every document; from there on each distinct fingerprint counts once.
2. Cut the 64 bits into ``RADIUS + 1`` blocks or more. Linked fingerprints agree in
   all blocks but ``RADIUS``, so they share one of the shards made by the values of
   the remaining blocks. More documents take more blocks, which keeps shards small.
3. Build a BK-tree of each shard: the children of a node are keyed by their distance
   to it, so a search follows only the edges within the radius of its own distance.
   A large shard is dealt over several trees, and each is sent to the others.
4. Every search yields the few links that connect what it found; the links of all
   shards are joined to groups.

Edge cases: a null text or one without words has fingerprint 0, which is linked like
any other; a text with fewer words is one shingle; rows that share a ``doc_id`` are
grouped each by its own text, and a missing one counts as none; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import map_batches, stored
from turnstile.operators import connected_groups, lookup_join

WORDS, SEED, RADIUS = 4, 42, 4
# Fingerprints of one tree, and nodes and searches that one pass holds in memory.
TREE_SIZE, AT_ONCE, SEARCHES = 4_096, 32_768, 512
# Shards are made finer until one holds about this many fingerprints.
SHARD_SIZE = 2_000
TEXTS_AT_ONCE = 1_000
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: bytes) -> int:
    """64-bit SimHash of a UTF-8 text's runs of ``WORDS`` lower-cased words, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(len(words) - WORDS + 1, 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    ends = ends[-n:].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        cut = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[cut], ends[cut])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` (its 64 bits as a signed number) of every document."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids, texts = batch.slice(start, TEXTS_AT_ONCE).columns
                values = np.array([fingerprint(t.as_py()) for t in texts], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([ids, pa.array(values)], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return map_batches(texts, compute, "doc_id bigint, fingerprint bigint")


class Trees:
    """BK-trees over the fingerprints ``values``, one for each value of ``tree``."""

    def __init__(self, values: np.ndarray, tree: np.ndarray):
        self.values = values
        # Each pass makes the first fingerprint of every open branch a node and hands the others to its children.
        parents, edges, nodes = [], [], []
        left, parent, edge = np.arange(len(values)), -1 - tree.astype(np.int64), np.zeros(len(values), np.int64)
        while len(left):
            order = np.lexsort((edge, parent))
            left, parent, edge = left[order], parent[order], edge[order]
            first = np.ones(len(left), bool)
            first[1:] = (parent[1:] != parent[:-1]) | (edge[1:] != edge[:-1])
            parents.append(parent[first]), edges.append(edge[first]), nodes.append(left[first])
            parent = left[first][np.cumsum(first) - 1][~first]
            left = left[~first]
            edge = np.bitwise_count(values[left] ^ values[parent]).astype(np.int64)
        key = np.concatenate(parents) * 65 + np.concatenate(edges)
        order = np.argsort(key)
        self.keys, self.nodes = key[order], np.concatenate(nodes)[order]

    def search(self, queries: np.ndarray, tree: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of all queries and of the fingerprints within ``radius`` of them in their tree."""
        who, low = np.arange(len(queries)), (-1 - tree.astype(np.int64)) * 65
        high, found = low, []
        while len(who):
            start, end = np.searchsorted(self.keys, low), np.searchsorted(self.keys, high, "right")
            n = end - start
            at = np.arange(n.sum()) + np.repeat(start - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
            who, node = np.repeat(who, n), self.nodes[at]
            distance = np.bitwise_count(queries[who] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            found.append((who[near], node[near]))
            low = node * 65 + np.maximum(distance - radius, 0)
            high = node * 65 + np.minimum(distance + radius, 64)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of ``a`` and ``b``, pair by pair, one label: the smallest place in either."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        open_ = low < high
        a, b = a[open_], b[open_]
        np.minimum.at(labels, high[open_], low[open_])
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def linked(values: np.ndarray, tree: np.ndarray, others: np.ndarray, other_tree: np.ndarray) -> np.ndarray:
    """Links between ``values`` and ``others`` of equal tree numbers, as few as connect each group; two columns."""
    trees, every = Trees(values, tree), np.concatenate([values, others])
    labels = np.arange(len(every))
    for start in range(0, len(others), SEARCHES):
        cut = slice(start, start + SEARCHES)
        who, node = trees.search(others[cut], other_tree[cut], RADIUS)
        join_labels(labels, who + len(values) + start, node)
    at = np.flatnonzero(every[labels] != every)
    return np.stack([every[labels[at]], every[at]])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints ``own`` and ``others`` of each row."""
    for batch in batches:
        ends, start = np.cumsum(batch.column("own").value_lengths().to_numpy()), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            rows = max(int(np.searchsorted(ends, before + AT_ONCE)) - start, 1)
            sides = []
            for side in batch.slice(start, rows).columns:
                values = side.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                sides += [values, np.repeat(np.arange(rows), side.value_lengths().to_numpy())]
            a, b = linked(*sides).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            start += rows


def block_count(n: int) -> int:
    """Blocks into which the bits are cut so that a shard holds about ``SHARD_SIZE`` of ``n`` fingerprints."""
    blocks = RADIUS + 1
    while blocks < 2 * RADIUS and n >> (64 * (blocks - RADIUS) // blocks) > SHARD_SIZE:
        blocks += 1
    return blocks


def shard_keys(value: Column, blocks: int) -> Column:
    """The shards of a fingerprint: for each choice of blocks but ``RADIUS``, its bits there and the choice's number."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
             for chosen in combinations(range(blocks), blocks - RADIUS)]
    signed = [m - 2 ** 64 if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("choice"), value.bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])


def links(distinct: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all groups of the distinct values of ``fingerprint``."""
    keys = shard_keys(F.col("fingerprint"), block_count(distinct.count()))
    entries = distinct.select("fingerprint", F.explode(keys).alias("shard"))
    large = stored(entries.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TREE_SIZE)
                   .select("shard", F.ceil(F.col("n") / TREE_SIZE).alias("trees")), "large-shards")
    number = F.pmod(F.xxhash64("fingerprint"), F.coalesce("trees", F.lit(1)))
    trees = stored(lookup_join(entries, large, "shard").groupBy("shard", "trees", number.alias("tree_no"))
                   .agg(F.collect_list("fingerprint").alias("own")), "fingerprint-shards")
    several = trees.where("trees > 1")
    across = several.alias("a").join(several.alias("b"), (F.col("a.shard") == F.col("b.shard"))
                                     & (F.col("a.tree_no") < F.col("b.tree_no"))) \
        .select("a.own", F.col("b.own").alias("others"))
    within = trees.where(F.size("own") > 1).select("own", F.col("own").alias("others"))
    return map_batches(within, _search, "a bigint, b bigint").unionByName(
        map_batches(across.repartition(F.rand(0)), _search, "a bigint, b bigint")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits), ``component_id``, the group's smallest ``doc_id``."""
    every = stored(fingerprints(docs), "fingerprints")
    distinct = stored(every.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    found = stored(links(distinct), "fingerprint-links")
    both = stored(found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b"))), "both-ways")
    groups = connected_groups(both).select(F.col("node").alias("fingerprint"), "label")
    labelled = distinct.join(groups, "fingerprint", "left") \
        .select("fingerprint", "least_id", F.coalesce("label", "fingerprint").alias("label"))
    least = labelled.groupBy("label").agg(F.min("least_id").alias("component_id"))
    found = stored(labelled.join(least, "label").select("fingerprint", "component_id"), "fingerprint-groups")
    return lookup_join(every, found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
