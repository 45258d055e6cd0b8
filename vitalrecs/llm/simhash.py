"""Near-duplicate documents by 64-bit SimHash fingerprints.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles. Two fingerprints are linked if they differ in at most ``max_bits``
bits, and documents linked directly or over others form one component.

Fingerprints that differ in at most ``d`` bits differ in at most ``d`` of
their eight bytes, so they share at least ``8 - d`` bytes at the same
positions. The inverted index therefore lists fingerprints by the bytes at
every choice of ``8 - d`` positions. Inside a list the positional bytes that
two fingerprints share are counted, pairs below the guaranteed count go, and
the bit distance of the rest is checked.

A list longer than ``MAX_LIST`` is not paired up. Its fingerprints go another
exact way: each stands for every value within half the distance, and those
that meet at a value are linked to one of them. The work for a fingerprint
is thus bounded however many others resemble it.

Words are runs of characters other than ASCII white space, with A-Z lowered.
A text with fewer words than a shingle is one shingle; without words (null or
empty) its fingerprint is zero, and such documents are linked with each other
as any equal texts are. Repeated rows and documents without an id take part
like all others; a component's id is its smallest document id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitalrecs.llm.common import stored, utf8
from vitalrecs.llm.components import connected_components
from vitalrecs.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
MAX_LIST = 512
SLICE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = ends[min(shingle_words, len(words)) - 1 :] - 1
    first = np.concatenate(([0], ends))[: len(last)]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(last), SLICE):
        spans = zip(first[at : at + SLICE].tolist(), last[at : at + SLICE].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last)).view(">i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The ``keep`` columns of every document and its fingerprint ``simhash`` (bigint)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(v.as_py(), shingle_words) for v in batch.column("_utf8")]
            yield batch.drop_columns(["_utf8"]).append_column("simhash", pa.array(values, pa.int64()))

    rows = docs.select(*keep, utf8(text).alias("_utf8"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{fields}, simhash long")


def _post(max_bits: int):
    """Index entries: for every choice of byte positions, the choice with its bytes, and the fingerprint."""
    choices = list(combinations(range(8), 8 - max_bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                values = batch.column(0)[at : at + 1024].to_numpy(zero_copy_only=False)
                octets = values.astype("<i8").view(np.uint8).reshape(-1, 8)
                for number, positions in enumerate(choices):
                    key = np.full(len(values), number, dtype=np.uint64)
                    for position in positions:
                        key = key * np.uint64(257) + octets[:, position]
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(values)], ["key", "value"])

    return run


def _pair(max_bits: int, max_list: int):
    """Verified links inside the lists of the index; members of long lists come back with a null partner."""
    choices = np.array([sum(255 << 8 * p for p in c) for c in combinations(range(8), 8 - max_bits)], dtype=np.uint64)
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(key: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        sizes = np.diff(np.append(starts, len(key)))
        size = np.repeat(sizes, sizes)
        rest = np.repeat(starts + sizes, sizes) - np.arange(len(key)) - 1
        left, right = [], []
        for step in range(1, min(max_list, int(sizes.max(initial=0)))):
            i = np.flatnonzero((rest >= step) & (size <= max_list))
            a, b = value[i], value[i + step]
            same = a ^ b
            octets = same.view(np.uint8).reshape(-1, 8) == 0
            shared = octets.sum(axis=1)
            # A pair that shares more bytes stands in several lists: the first choice of shared bytes counts.
            first = np.cumsum(octets, axis=1) <= 8 - max_bits
            mask = ((octets & first) * np.uint8(255)).view(np.uint64).ravel()
            mine = mask == masks(key[i])
            keep = (shared >= 8 - max_bits) & mine & (np.bitwise_count(same) <= max_bits)
            left.append(a[keep])
            right.append(b[keep])
        dense = value[size > max_list]
        a = np.concatenate([*left, dense]).view(np.int64)
        b = np.concatenate([*right, dense]).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(a), pa.array(b, mask=np.arange(len(b)) >= len(b) - len(dense))], schema=schema
        )

    def masks(key: np.ndarray) -> np.ndarray:
        return choices[(key // np.uint64(257 ** (8 - max_bits))).astype(np.int64)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, value = np.empty(0, np.uint64), np.empty(0, np.uint64)
        for batch in batches:
            key = np.concatenate((key, batch.column(0).to_numpy().view(np.uint64)))
            value = np.concatenate((value, batch.column(1).to_numpy().view(np.uint64)))
            # The last list may go on in the next batch. A long one is cut if both parts are still known as long.
            whole = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if len(key) - whole > 2 * max_list + 1:
                whole = len(key) - max_list - 1
            yield links(key[:whole], value[:whole])
            key, value = key[whole:], value[whole:]
        yield links(key, value)

    return run


def _near_values(max_bits: int):
    """Every value within half the distance of a fingerprint, and how far away it is."""
    schema = pa.schema([("center", pa.int64()), ("away", pa.int32()), ("value", pa.int64())])
    flips = [
        (away, np.array([sum(1 << b for b in c) for c in combinations(range(64), away)], dtype=np.uint64))
        for away in range((max_bits + 1) // 2 + 1)
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64):
                for away, flip in flips:
                    near = (value ^ flip).view(np.int64)
                    own = np.full(len(near), value, np.uint64).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(near), pa.array(np.full(len(near), away, np.int32)), pa.array(own)], schema=schema
                    )

    return run


def near_links(values: DataFrame, max_bits: int = MAX_BITS, max_list: int = MAX_LIST) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``values`` has one column of distinct fingerprints. Every link is true;
    fingerprints from long lists get enough links to connect them.
    """
    entries = values.mapInArrow(_post(max_bits), "key long, value long")
    found = stored(
        entries.repartition("key").sortWithinPartitions("key").mapInArrow(_pair(max_bits, max_list), "a long, b long"),
        "near-values",
    )
    dense = found.where("b is null").select("a").distinct()
    near = dense.mapInArrow(_near_values(max_bits), "center long, away int, value long")
    # At most one fingerprint for each bit pattern within half the distance, so lists stay short.
    met = near.groupBy("center").agg(F.sort_array(F.collect_list(F.struct("away", "value"))).alias("met"))
    stars = met.where("size(met) > 1").select(F.col("met")[0].alias("least"), F.explode("met").alias("other"))
    stars = stars.where(F.col("least.away") + F.col("other.away") <= max_bits)
    return found.where("b is not null").unionByName(
        stars.select(F.col("least.value").alias("a"), F.col("other.value").alias("b")).where("a != b").distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
    id_column: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Every document's id, ``simhash`` and ``component_id``."""
    marked = stored(fingerprints(docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text")),
                                 ["doc_id"], "text", shingle_words), "simhash")
    values = stored(marked.groupBy("simhash").agg(F.min("doc_id").alias("least")), "simhash-values")
    groups = connected_components(near_links(values.select("simhash"), max_bits))
    rooted = values.join(groups, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "least", F.coalesce("root", "simhash").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("simhash", "component_id")
    return marked.join(named, "simhash").select("doc_id", "simhash", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and component of every stored document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
