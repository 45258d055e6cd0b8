"""Mixing sources to target weights in fixed-length blocks.

The words of each source are laid out one document after the other and cut
into blocks of ``block_words``. A source's target decides how many block slots
the mix gives it; a multinomial draw spreads those slots over the output
shards. Slot ``k`` of a source takes block ``permutation(k)``: each pass over
the source visits its blocks in another pseudorandom order, so no block is
taken a second time before every block was taken once. Slots and blocks meet
in an equi-join on (source, block number).

Sources weigh 1, 2, 3, 1, 2, 3, ... in the order of their names, null last.
A source's target stops at ``MAX_REPEATS`` times its size and the excess goes
to the others by weight. Everything is seeded, so reruns agree. Documents
without words (null or empty text) belong to their source but no block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalrecs.llm.common import stored, utf8
from vitalrecs.operators.ordering import with_positions
from vitalrecs.sources.tables import read_table

BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
RUN_BLOCKS = 64
MAX_REPEATS = 3
SEED = 20
DRAWS = pa.schema([
    ("_source", pa.int32()), ("_blocks", pa.int64()), ("shard", pa.int32()),
    ("_first", pa.int64()), ("_count", pa.int64()),
])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [len(text.as_py().split()) for text in batch.column("_utf8")]
        yield batch.drop_columns(["_utf8"]).append_column("_size", pa.array(sizes, pa.int64()))


def with_sizes(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """A stored table of the ``keep`` columns, the number of words ``_size`` and a row number ``_row``."""
    rows = docs.select(*keep, utf8(text).alias("_utf8"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    counted = rows.mapInArrow(_count_words, f"{fields}, _size long")
    return stored(counted.withColumn("_row", F.monotonically_increasing_id()), "mix-sizes")


def source_targets(sized: DataFrame, source: str = "source") -> DataFrame:
    """Per source: its number ``_source``, its ``source_size`` and its ``target`` in words."""
    totals = sized.groupBy(F.col(source).alias("_name")).agg(F.sum("_size").alias("source_size"))
    ranked = stored(with_positions(totals, [F.col("_name").asc_nulls_last()], name="_source"), "mix-sources")
    ranked = ranked.withColumn("_weight", (F.col("_source") - 1) % 3 + 1)
    cap = F.col("source_size") * F.lit(float(MAX_REPEATS))
    level, full = 0.0, -1
    while True:
        # Words per unit of weight, with the sources that the last level fills up taken out.
        over = cap <= F.col("_weight") * level
        total, capped, weight, count = ranked.agg(
            F.sum("source_size"), F.sum(F.when(over, cap)), F.sum(F.when(~over, F.col("_weight"))), F.count_if(over)
        ).first()
        if count == full or not weight:
            break
        full = count
        level = ((total or 0) - (capped or 0.0)) / weight
    return ranked.select(
        "_name", "_source", "source_size", F.least(cap, F.col("_weight") * F.lit(float(level))).alias("target")
    )


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed pseudorandom permutation of ``range(size)`` at the given places.

    A four-round Feistel network permutes the next power of four; values that
    fall outside ``range(size)`` walk on until they are inside.
    """
    half = max(1, math.ceil(math.log2(max(size, 2)) / 2))
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(1, 1 << 63, 4, dtype=np.uint64) | np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for k in keys:
            mixed = (right + k) * k
            left, right = right, left ^ (((mixed ^ (mixed >> np.uint64(29))) * k >> np.uint64(33)) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _draw_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each source, the slots that every output shard gets: a multinomial draw."""
    for batch in batches:
        for row in batch.to_pylist():
            rng = np.random.default_rng((SEED, row["_source"]))
            counts = rng.multinomial(row["_slots"], np.full(row["_shards"], 1 / row["_shards"]))
            ends = np.cumsum(counts)
            shards = np.flatnonzero(counts)
            drawn = [
                np.full(len(shards), row["_source"]), np.full(len(shards), row["_blocks"]), shards,
                (ends - counts)[shards], counts[shards],
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(drawn, DRAWS.types, strict=True)], schema=DRAWS
            )


def _take_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The block that each slot takes."""
    for batch in batches:
        for row in batch.to_pylist():
            slots = np.arange(row["_first"], row["_first"] + row["_count"])
            rounds, places = np.divmod(slots, row["_blocks"])
            blocks = np.empty_like(places)
            for again in np.unique(rounds):
                chosen = rounds == again
                blocks[chosen] = permuted(places[chosen], row["_blocks"], SEED + 1009 * row["_source"] + int(again))
            n = len(slots)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, row["_source"], np.int32)), pa.array(blocks), pa.array(rounds.astype(np.int32)),
                 pa.array(np.full(n, row["shard"], np.int32)), pa.array(slots)],
                names=["_source", "_block", "round", "shard", "slot"],
            )


def mix(sized: DataFrame, targets: DataFrame, source: str = "source") -> DataFrame:
    """The mix as spans of documents.

    One row per document part of each taken block: output ``shard``, the
    source's ``slot``, the ``round`` (pass over the source), the document's
    ``_row``, and the part's first word and number of words.
    """
    numbered = sized.where("_size > 0").join(
        targets.select("_name", "_source", "source_size"), F.col(source).eqNullSafe(F.col("_name"))
    )
    # Long sources are laid out as several runs, so none has to pass through one task. Number and
    # length of the runs both grow with the square root of the source: neither list gets long.
    runs = F.floor(F.sqrt(F.col("source_size") / (BLOCK_WORDS * RUN_BLOCKS))) + 1
    laid = numbered.select(
        "_row", "_size", "_source", F.pmod(F.xxhash64("_row"), runs).cast("int").alias("_run")
    )
    before = Window.partitionBy("_source", "_run").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    laid = laid.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    run_blocks = laid.groupBy("_source", "_run").agg(
        F.ceil(F.sum("_size") / BLOCK_WORDS).alias("_n")
    )
    earlier = Window.partitionBy("_source").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    run_blocks = stored(
        run_blocks.withColumn("_base", F.coalesce(F.sum("_n").over(earlier), F.lit(0))), "mix-runs"
    )
    first, last = F.expr(f"_start div {BLOCK_WORDS}"), F.expr(f"(_start + _size - 1) div {BLOCK_WORDS}")
    parts = (
        laid.join(run_blocks, ["_source", "_run"])
        .withColumn("_b", F.explode(F.sequence(first, last)))
        .withColumn("first_word", F.greatest(F.col("_b") * BLOCK_WORDS - F.col("_start"), F.lit(0)))
        .withColumn(
            "n_words",
            F.least((F.col("_b") + 1) * BLOCK_WORDS - F.col("_start"), F.col("_size")) - F.col("first_word"),
        )
        .select("_source", (F.col("_base") + F.col("_b")).alias("_block"), "_row", "first_word", "n_words")
    )

    blocks = run_blocks.groupBy("_source").agg(F.sum("_n").alias("_blocks"))
    slots = F.least(
        F.round(F.col("target") / F.col("source_size") * F.col("_blocks")), F.col("_blocks") * MAX_REPEATS
    ).cast("long")
    draws = targets.where("source_size > 0").join(blocks, "_source").select(
        "_source", "_blocks", slots.alias("_slots")
    )
    shards = math.ceil((draws.agg(F.sum("_slots")).first()[0] or 1) / SHARD_BLOCKS)
    spread = draws.withColumn("_shards", F.lit(shards)).mapInArrow(
        _draw_slots, "_source int, _blocks long, shard int, _first long, _count long"
    )
    taken = spread.repartition("_source", "shard").mapInArrow(
        _take_blocks, "_source int, _block long, round int, shard int, slot long"
    )
    # Both sides grow with the corpus, so neither may be broadcast.
    return taken.hint("merge").join(parts, ["_source", "_block"]).select(
        "shard", "slot", "round", "_row", "first_word", "n_words"
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every stored document the mix takes, beside its source's target."""
    sized = with_sizes(read_table(spark, data_dir, "documents"), ["doc_id", "source"])
    targets = stored(source_targets(sized), "mix-targets")
    taken = mix(sized, targets).groupBy("_row").agg(F.sum("n_words").alias("taken"))
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_name")))
        .join(taken, "_row", "left")
        .select(
            "doc_id", F.col("_size").alias("size"), "source_size", "target",
            F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source",
        )
    )


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for value, spans in zip(batch.column("_utf8"), batch.column("_spans"), strict=True):
            texts.append(cut_words(value.as_py(), [(s["first_word"], s["n_words"]) for s in spans.as_py()]))
        rest = batch.drop_columns(["_utf8", "_spans"])
        yield rest.append_column("_mixed", pa.array(texts, pa.string()))


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> str:
    """The text from each span's first word up to the next word after it, white space included."""
    data = np.frombuffer(text, np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    starts = np.append(starts, len(text))
    return b"".join(text[starts[a] : starts[a + n]] for a, n in spans).decode("utf-8")


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    A document appears once for every pass of the mix that takes words of it,
    with just those words. Documents the mix takes nothing of do not appear.
    """
    sized = with_sizes(docs.withColumn("_text", F.col(text)), docs.columns, "_text")
    spans = mix(sized, stored(source_targets(sized, source), "mix-targets"), source)
    chosen = spans.groupBy("_row", "round").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("_spans")
    ).select("_row", "_spans")
    rows = sized.join(chosen, "_row").select(
        *[c for c in docs.columns if c != text], utf8(text).alias("_utf8"), "_spans"
    )
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-2])
    cut = rows.mapInArrow(_cut_texts, f"{fields}, _mixed string")
    return cut.select(*[F.col("_mixed").alias(text) if c == text else F.col(c) for c in docs.columns])
