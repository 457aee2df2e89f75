"""Shards of nearly equal size from a consistent-hash ring with bounded loads.

The ring is cut into a fixed number of cells. A document falls into the cell
its id hashes to, and a cell belongs to the shard whose virtual node comes next
clockwise. A shard takes cells up to its load bound; a cell that no longer fits
goes on clockwise to the next shard with room. So balance is certain, and a
change of sizes moves only the cells that overflow. Cells and virtual nodes keep
their places when the number of shards changes, so most documents stay.

Spark sums the documents of each cell; the walk round the ring sees only these
sums (at most ``CELLS`` rows, whatever the corpus holds) and its
result goes back as a lookup table of the same bounded size.

Edge cases: a null text has no bytes and checksum 0; documents without an id
are placed by their text; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.frames import stored

# The same for any number of shards.
CELLS = 2 ** 17
VIRTUAL_NODES = 64
# Share by which a shard may exceed the mean load.
SLACK = 0.0005
# Bytes counted for a document besides its text.
ROW_BYTES = 16


def ring_nodes(shards: int, cells: int) -> list[tuple[int, int]]:
    """Virtual nodes ``(cell, shard)`` in clockwise order."""
    def position(shard: int, copy: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{copy}".encode(), digest_size=8).digest(), "big") % cells

    return sorted((position(s, v), s) for s in range(shards) for v in range(VIRTUAL_NODES))


def place_cells(loads: list[tuple[int, int]], shards: int, cells: int, slack: float = SLACK) -> dict[int, int]:
    """Shard of each cell, from ``(cell, size)`` pairs.

    Large cells are placed first, so that small ones fill the gaps. A cell that
    fits nowhere goes to the shard with the least load.
    """
    bound = sum(size for _, size in loads) / shards * (1 + slack)
    least = min((size for _, size in loads), default=0)
    nodes, used, placed = ring_nodes(shards, cells), [0] * shards, {}
    for cell, size in sorted(loads, key=lambda x: (-x[1], x[0])):
        at = bisect_left(nodes, (cell, -1))
        clockwise = (nodes[(at + step) % len(nodes)][1] for step in range(len(nodes)))
        shard = next((s for s in clockwise if used[s] + size <= bound), None)
        if shard is None:
            shard = min(range(shards), key=lambda s: (used[s], s))
        placed[cell] = shard
        used[shard] += size
        if used[shard] + least > bound:  # full for good: its nodes leave the ring
            nodes = [n for n in nodes if n[1] != shard] or nodes
    return placed


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES``; ``slot`` numbers the
    documents of a shard from 0 without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(F.xxhash64("doc_id"))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.pmod(key, F.lit(CELLS)).cast("int").alias("cell")), "sized-documents")

    sums = rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    counts = {r["cell"]: r["n"] for r in sums}
    placed = place_cells([(r["cell"], r["size"]) for r in sums], shards, CELLS)
    table, filled = [], [0] * shards
    for cell in sorted(placed):
        table.append([cell, placed[cell], filled[placed[cell]]])
        filled[placed[cell]] += counts[cell]

    ring = docs.sparkSession.range(1).select(
        F.explode(F.from_json(F.lit(json.dumps(table)), "array<array<bigint>>")).alias("c")
    ).select(F.col("c")[0].cast("int").alias("cell"), F.col("c")[1].cast("int").alias("shard"),
             F.col("c")[2].alias("before"))
    in_cell = Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")
    return rows.join(F.broadcast(ring), "cell").select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("before") + F.row_number().over(in_cell) - 1).cast("bigint").alias("slot"))
