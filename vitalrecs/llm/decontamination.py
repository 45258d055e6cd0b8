"""Benchmark passages in training documents, found by winnowing.

Every window of ``WINDOW`` consecutive words keeps the least hash of the
``GRAM``-word grams inside it. Two equal windows keep the same hash, so a span
of ``WINDOW`` or more words that a document shares with a benchmark item always
shares a fingerprint, while a document stores one fingerprint for some three
words. Documents meet the benchmark on those fingerprints; where one is found,
the windows it stands for are compared word by word, which extends the hit to
the whole shared span and drops chance matches.

An item of fewer than ``WINDOW`` words is one window of its own length; for
each such length that occurs, every gram of that length is a fingerprint.

Benchmark windows are broadcast in blocks of at most ``BLOCK_WINDOWS``; a
larger benchmark takes one pass over the documents for each block.

Words are runs of ASCII letters, digits and all characters beyond ASCII, with
A-Z lowered. A null, empty or wordless text has no words: as a document it is
clean, as an item it matches nothing. Repeated documents are judged each like
the first. Rows of the benchmark that share an id are parts of one item; rows
without an id count as one item that the list of ids leaves out.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrecs.llm.common import stored
from vitalrecs.sources.tables import read_table

WINDOW = 10
GRAM = 5
BLOCK_WINDOWS = 500_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column | str) -> Column:
    """The lowered words of a text; none for null."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BETWEEN_WORDS), "")


def _gram_hashes(words: Column, length: int) -> Column:
    """The hash of the gram that begins at each word; grams cut short by the end come out too."""
    return F.transform(words, lambda _, i: F.xxhash64(*[F.get(words, i + n) for n in range(length)]))


def _up_to(last: Column) -> Column:
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def with_window_runs(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``_runs``: fingerprints with the first and last window (by first word) that keep each of them.

    ``docs`` has the column ``_words``; ``lengths`` names the window lengths to cover.
    """
    words, runs = F.col("_words"), []
    if WINDOW in lengths:
        docs = docs.withColumn("_grams", _gram_hashes(words, GRAM))
        grams = F.col("_grams")
        least = F.transform(_up_to(F.size(words) - WINDOW), lambda i: F.least(
            *[F.get(grams, i + n) for n in range(WINDOW - GRAM + 1)]
        ))
        docs = docs.withColumn("_least", least)
        kept = F.col("_least")
        docs = docs.withColumn("_firsts", F.filter(
            _up_to(F.size(kept) - 1), lambda i: (i == 0) | (F.get(kept, i) != F.get(kept, i - 1))
        ))
        firsts = F.col("_firsts")
        runs.append(F.transform(firsts, lambda first, i: F.struct(
            F.lit(WINDOW).alias("length"), F.get(kept, first).alias("hash"), first.alias("first"),
            (F.coalesce(F.get(firsts, i + 1), F.size(kept)) - 1).alias("last"),
        )))
    for length in sorted(set(lengths) - {WINDOW}):
        runs.append(F.transform(_up_to(F.size(words) - length), lambda i: F.struct(
            F.lit(length).alias("length"), F.xxhash64(*[F.get(words, i + n) for n in range(length)]).alias("hash"),
            i.alias("first"), i.alias("last"),
        )))
    return docs.withColumn("_runs", F.concat(*runs)).drop("_grams", "_least", "_firsts")


def _windows(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row for each window of the runs in ``_run``: its first word's place, length and text."""
    placed = rows.select(*keep, "_words", "_run", F.explode(F.sequence("_run.first", "_run.last")).alias("_first"))
    text = F.array_join(F.slice("_words", F.col("_first") + 1, F.col("_run.length")), " ")
    run = [F.col("_run.length").alias("_length"), F.col("_run.hash").alias("_hash")]
    return placed.select(*keep, *run, "_first", text.alias("_window"))


def benchmark_windows(items: DataFrame) -> tuple[DataFrame, list[int]]:
    """The distinct windows of all items with a class for the set of items that hold them, and their lengths.

    The first frame has one row for each window and item.
    """
    worded = items.select("item_id", words_of("text").alias("_words")).where(F.size("_words") > 0)
    parts = []
    for length in range(1, WINDOW + 1):
        fits = F.size("_words") >= WINDOW if length == WINDOW else F.size("_words") == length
        parts.append(with_window_runs(worded.where(fits), [length]))
    runs = reduce(DataFrame.unionByName, parts).select("item_id", "_words", F.explode_outer("_runs").alias("_run"))
    windows = stored(_windows(runs, ["item_id"]).drop("_first").distinct(), "benchmark-windows")
    return windows, [r[0] for r in windows.select("_length").distinct().collect()]


def _covered(spans: Column) -> Column:
    """How many words lie inside the spans, sorted structs of a first word and the word after the last."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, start, lambda seen, span: F.struct(
        F.greatest(seen["end"], span["end"]).alias("end"),
        (seen["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["end"], span["first"]))).alias("n"),
    ), lambda seen: seen["n"])


def shared_windows(docs: DataFrame, windows: DataFrame, lengths: list[int], keep: list[str]) -> DataFrame:
    """Every window of ``docs`` that the benchmark has too: the ``keep`` columns, first word, length and window.

    ``docs`` needs ``_words``.
    """
    blocks = -(-windows.select("_window").distinct().count() // BLOCK_WINDOWS)
    runs = with_window_runs(docs, lengths).select(*keep, "_words", F.explode_outer("_runs").alias("_run"))
    found = []
    for block in range(blocks):
        own = windows.where(F.pmod("_hash", F.lit(blocks)) == block)
        prints = own.select(F.col("_hash").alias("_print")).distinct()
        texts = own.select("_window").distinct()
        hits = runs.join(F.broadcast(prints), F.col("_run.hash") == F.col("_print"))
        found.append(_windows(hits, keep).join(F.broadcast(texts), "_window"))
    return reduce(DataFrame.unionByName, found)


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items these windows come from.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are left out. ``items`` in the result is the array
    of the item ids as text, sorted.
    """
    windows, lengths = benchmark_windows(items)
    key = [F.col("doc_id"), F.xxhash64("text").alias("_text")]
    worded = docs.select(*key, words_of("text").alias("_words"))
    counts = docs.select(*key, F.size(words_of("text")).cast("long").alias("n_words"))
    no_items = F.array().cast("array<string>")
    if not lengths:
        none = F.lit(0).cast("long")
        return counts.select("doc_id", "n_words", none.alias("n_hit"), none.alias("n_items"), no_items.alias("items"))
    hits = stored(shared_windows(worded, windows, lengths, ["doc_id", "_text"]), "benchmark-hits")
    end = (F.col("_first") + F.col("_length")).alias("end")
    spans = F.array_sort(F.collect_set(F.struct(F.col("_first").alias("first"), end)))
    covered = hits.groupBy("doc_id", "_text").agg(_covered(spans).alias("n_hit"))

    # Items are gathered once for each set of items that share a window, not for each window.
    sets = windows.groupBy("_window").agg(
        F.array_sort(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit("")))).alias("_ids")
    )
    classed = sets.select("_window", F.xxhash64("_ids").alias("_class"), "_ids")
    members = classed.select("_class", F.explode("_ids").alias("_item")).distinct()
    met = hits.select("doc_id", "_text", "_window").distinct().join(classed.select("_window", "_class"), "_window")
    named = met.select("doc_id", "_text", "_class").distinct().join(members, "_class")
    listed = named.groupBy("doc_id", "_text").agg(F.array_sort(F.collect_set("_item")).alias("items"))

    def beside(left: DataFrame, right: DataFrame) -> DataFrame:
        there = right.withColumnsRenamed({"doc_id": "_id", "_text": "_t"})
        return left.join(there, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_t")), "left").drop("_id", "_t")

    found = beside(counts, beside(covered, listed))
    every = F.coalesce("items", no_items)
    return found.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(every).cast("long").alias("n_items"), F.array_remove(every, "").alias("items"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document is made of benchmark passages, with a digest of the items' ids."""
    found = contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "items",
    )
