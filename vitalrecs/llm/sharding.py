"""Balanced shards of whole text groups: minimax contiguous partition.

Documents with equal texts are one atomic group and never part. Groups lie on
a line in the order of their text's hash. The line is cut into contiguous
shards so that the largest shard is as small as possible: a binary search
over the shard capacity, each candidate checked by filling shards greedily.
A group too large for an even share has a shard of its own and leaves the
sizes of the others equal.

The search runs on the sizes of ``CELLS_PER_SHARD`` cells of the hash line per
shard, so its input is bounded whatever the number of documents, and a cut is
never further from the ideal one than one cell. A null text counts as empty;
repeated rows each take a slot of their own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrecs.llm.common import stored, utf8
from vitalrecs.operators.ordering import with_positions
from vitalrecs.sources.tables import read_table

CELLS_PER_SHARD = 4096
ROW_OVERHEAD_BYTES = 8


def fill_greedily(sums: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """Ends of at most ``shards`` contiguous runs of at most ``capacity``; None if there are more.

    ``sums`` holds the running totals of the group sizes. A group over
    ``capacity`` is a run of its own.
    """
    ends, filled = [], 0
    for _ in range(shards):
        following = int(sums[np.searchsorted(sums, filled, side="right")])
        end = int(np.searchsorted(sums, max(filled + capacity, following), side="right"))
        ends.append(end)
        if end == len(sums):
            return ends
        filled = int(sums[end - 1])
    return None


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """End index of each shard, the largest shard being as small as possible.

    Groups too large for an even share get a shard each, and the groups
    between them are cut in the same way into the shards that are left.
    """
    sums = np.cumsum(sizes, dtype=np.int64)
    if not len(sums) or not sums[-1]:
        return [len(sums)] * shards
    low, high = 0, int(sums[-1])
    while low < high:
        middle = (low + high) // 2
        if fill_greedily(sums, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    ends = fill_greedily(sums, low, shards)
    parts: list[list[int]] = []  # start, end, size and number of shards of each stretch
    alone = True
    for start, end in zip([0, *ends], ends, strict=False):
        size, before = int(sizes[start:end].sum()), alone
        alone = size > low
        if alone or before:
            parts.append([start, end, size, 1])
        else:
            parts[-1][1:] = [end, parts[-1][2] + size, parts[-1][3] + 1]
    if len(parts) == 1:
        return ends + [len(sums)] * (shards - len(ends))
    even = [part for part in parts if part[2] <= low * part[3]]
    for _ in range(shards - len(ends) if even else 0):
        max(even, key=lambda part: part[2] / part[3])[3] += 1
    cuts = []
    for start, end, _, count in parts:
        cuts += [start + cut for cut in minimax_cuts(sizes[start:end], count)] if count > 1 else [end]
    return cuts + [len(sums)] * (shards - len(cuts))


def shard_texts(docs: DataFrame, shards: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's size in bytes, the CRC-32 of its text, its shard and its slot there.

    ``size`` is the text's UTF-8 length plus a fixed overhead per row. Slots
    count from 0 in each shard without gaps, equal texts next to each other.
    """
    cells = shards * CELLS_PER_SHARD
    data = utf8(text)
    sized = stored(
        docs.select(
            F.col(id_column).alias("doc_id"),
            (F.octet_length(data) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
            F.crc32(data).alias("text_crc32"),
            F.xxhash64(data).alias("_group"),
        ).withColumn("_cell", F.pmod("_group", F.lit(cells)).cast("int")),
        "shard-sizes",
    )
    sizes = np.zeros(cells, dtype=np.int64)
    for cell, size in sized.groupBy("_cell").agg(F.sum("size")).toLocalIterator():
        sizes[cell] = size
    ends = minimax_cuts(sizes, shards)
    shard = F.lit(0)
    for end in ends[:-1]:
        shard = shard + (F.col("_cell") >= end).cast("int")
    placed = with_positions(
        sized.withColumn("shard", shard),
        [F.col("_cell"), F.col("_group"), F.col("doc_id").asc_nulls_last()],
        within=("shard",), name="slot", kind="long",
    )
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents in 24 shards of nearly equal size in bytes.

    ``law`` names what the shards keep equal; ``grown_shard``, the shard under
    one more shard, is null because adding a shard moves every cut.
    """
    placed = shard_texts(read_table(spark, data_dir, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
