"""Approximate dependencies: which codes determine others, but for a few exceptions.

Counting every set of codes over all rows would take thousands of shuffles.
Most sets are ruled out before: the exceptions found inside separate blocks of
rows add up to no more than the exceptions among all rows. A set with many
exceptions in one block has enough of them for the blocks that follow, so it is
not counted there. Only what the blocks leave is counted exactly by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalrecs.storage import fresh_output_dir

# Numbers for the values of four columns of a block, 15 bits each, fit into 64 bits.
BLOCK_ROWS = 1 << 15

# The positions of the determining codes, and that of the determined code.
Rule = tuple[tuple[int, ...], int]


def _starts(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))


def block_exceptions(known: np.ndarray, other: np.ndarray, bits: int) -> int:
    """Rows whose ``other`` is not the most frequent one among rows of equal ``known``.

    Negative numbers are nulls; those of ``other`` have up to ``bits`` bits.
    """
    pairs = (known << bits) | other
    if pairs.max() < 1 << 31:
        pairs = pairs.astype(np.int32)  # sorts in half the time
    pairs.sort()
    pairs = pairs[np.searchsorted(pairs, 0):]
    if not len(pairs):
        return 0
    starts = _starts(pairs)
    counts = np.diff(starts, append=len(pairs))
    return len(pairs) - int(np.maximum.reduceat(counts, _starts(pairs[starts] >> bits)).sum())


def _blocks(batches: Iterator[pa.RecordBatch], largest: int) -> Iterator[pa.Table]:
    """The rows in blocks of up to ``largest``; the first are smaller, as they rule out most sets."""
    waiting, missing, size = [], max(largest // 16, 1), max(largest // 16, 1)
    for batch in batches:
        while batch.num_rows:
            waiting.append(batch.slice(0, missing))
            batch = batch.slice(missing)
            missing -= waiting[-1].num_rows
            if not missing:
                yield pa.Table.from_batches(waiting)
                waiting, missing, size = [], min(2 * size, largest), min(2 * size, largest)
    if waiting:
        yield pa.Table.from_batches(waiting)


def _numbered(column: pa.ChunkedArray) -> np.ndarray:
    """A number from 0 for each value of a block's column, -1 for null."""
    return column.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy().astype(np.int64)


def exceptions_in_blocks(batches: Iterator[pa.RecordBatch], rules: list[Rule], percent: int, block_rows: int) -> np.ndarray:
    """Exceptions of each rule in blocks of rows; a rule rests while it has more than ``percent`` of the rows so far."""
    found, seen = np.zeros(len(rules), dtype=np.int64), 0
    for block in _blocks(batches, block_rows):
        seen += block.num_rows
        columns = [_numbered(column) for column in block.columns]
        bits = [max(int(column.max()), 0).bit_length() for column in columns]
        last, known = None, None
        for i in np.flatnonzero(100 * found <= percent * seen).tolist():
            determinants, determined = rules[i]
            if determinants != last:
                last, known = determinants, columns[determinants[0]]
                for d in determinants[1:]:
                    known = (known << bits[d]) | columns[d]
            found[i] += block_exceptions(known, columns[determined], bits[determined])
    return found


def _least_exceptions(rows: DataFrame, rules: list[Rule], percent: int) -> dict[int, int]:
    """Per rule (its index), a number of exceptions that the whole table reaches or exceeds."""
    block_rows = BLOCK_ROWS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = exceptions_in_blocks(batches, rules, percent, block_rows)
        yield pa.RecordBatch.from_pydict({"rule": pa.array(range(len(rules)), pa.int32()), "exceptions": found})

    found = rows.mapInArrow(count, "rule int, exceptions long")
    return {r["rule"]: r["n"] for r in found.groupBy("rule").agg(F.sum("exceptions").alias("n")).collect()}


def _exact(rows: DataFrame, rules: list[Rule]) -> dict[int, tuple[int, int]]:
    """Per rule (its index), the rows without a null in its codes, and the exceptions among them."""
    if not rules:
        return {}
    # Rules over the same columns share one count of their combinations.
    used = sorted({c for known, other in rules for c in (*known, other)})
    names = [rows.columns[c] for c in used]
    sets = sorted({tuple(sorted((*known, other))) for known, other in rules})
    left_out = {s: sum(1 << i for i, c in enumerate(reversed(used)) if c not in s) for s in sets}
    combined = rows.groupingSets([[rows.columns[c] for c in s] for s in sets], *names).agg(
        F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_left_out"),
    )
    listed = rows.sparkSession.createDataFrame(
        [(i, left_out[tuple(sorted((*known, other)))], [used.index(k) for k in known], used.index(other))
         for i, (known, other) in enumerate(rules)],
        "rule int, _left_out long, _known array<int>, _other int",
    )
    values = combined.select(F.array(*[F.col(c).cast("string") for c in names]).alias("_values"), "_n", "_left_out")
    stated = values.join(F.broadcast(listed), "_left_out").select(
        "rule", F.expr("transform(_known, i -> _values[i])").alias("known"), F.expr("_values[_other]").alias("other"), "_n",
    ).where("other is not null and not exists(known, k -> k is null)")
    groups = stated.groupBy("rule", "known").agg(F.sum("_n").alias("n"), F.max("_n").alias("most"))
    totals = groups.groupBy("rule").agg(F.sum("n").alias("n"), F.sum(F.col("n") - F.col("most")).alias("exceptions"))
    return {r["rule"]: (r["n"], r["exceptions"]) for r in totals.collect()}


def dependencies(rows: DataFrame, codes: tuple[str, ...], largest: int = 3, percent: int = 1) -> DataFrame:
    """The smallest sets of up to ``largest`` codes that determine another code.

    A set determines a code if at most ``percent`` of the rows without a null
    in any of them are exceptions: their value is not the most frequent one
    among the rows that agree in the whole set. Returns ``determinants`` (names
    in the order of ``codes``, joined by commas), ``determined``, ``n`` and
    ``n_exceptions``. Only figures per set of codes reach Spark's driver.
    """
    spark, path = rows.sparkSession, fresh_output_dir(rows.sparkSession, "codes")
    rows = rows.select(*codes)
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    total = rows.count()
    # Tasks of a few rows would find too few exceptions to rule anything out.
    blocks = rows.coalesce(max(total // BLOCK_ROWS, 1))
    found: dict[Rule, tuple[int, int]] = {}
    for size in range(1, largest + 1):
        rules = [
            (known, other)
            for known in combinations(range(len(codes)), size) for other in range(len(codes))
            if other not in known and not any((part, other) in found for k in range(1, size) for part in combinations(known, k))
        ]
        least = _least_exceptions(blocks, rules, percent)
        rules = [rule for i, rule in enumerate(rules) if 100 * least.get(i, 0) <= percent * total]
        for i, (n, exceptions) in _exact(rows, rules).items():
            if 100 * exceptions <= percent * n:
                found[rules[i]] = (n, exceptions)
    return spark.createDataFrame(
        [(",".join(codes[k] for k in known), codes[other], *figures) for (known, other), figures in found.items()],
        "determinants string, determined string, n long, n_exceptions long",
    )
