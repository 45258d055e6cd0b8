"""Packing tokenized documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest; nothing
else is cut. Partitions of a bounded number of pieces are packed on their own,
longest piece first, each into the fullest sequence that still has room. A
lower bound from dual feasible functions then certifies a partition's number
of sequences. Partitions above their bound give up the pieces of their
sequences that are not full; those pieces meet in newly mixed partitions of
the same bounded size and are packed again. This ends when no partition has a
gap, when a single partition was packed, or when a round saved less than one
sequence for each partition. A repacking that needs more sequences is not
taken over.

A null or empty text is the separator alone. Repeated rows are packed as
documents of their own, and documents without an id are packed like others.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrecs.llm.common import stored
from vitalrecs.llm.word_bpe import WordEncoder
from vitalrecs.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
PARTITION_PIECES = 50_000
BATCH_CHARACTERS = 4_000_000


def _slices(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of about ``limit`` in total size, at least one item each."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, keep: list[str], text: str = "text", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """The pieces of every document: ``piece`` number, ``start``, ``length`` and the packed ``ids``.

    ``tokenizer_path`` names a word-level BPE file that every executor can read.
    """
    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    separator = np.array([SEPARATOR_ID], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path)
        for batch in batches:
            texts = batch.column("_text")
            for low, high in _slices(pa.compute.binary_length(texts).to_pylist(), BATCH_CHARACTERS):
                encoded = encoder.encode(texts[low:high].to_pylist())
                row, piece, start, length, ids = [], [], [], [], []
                for at, packed in enumerate(encoded, low):
                    packed += separator
                    for number, first in enumerate(range(0, len(packed), 4 * capacity)):
                        part = packed[first : first + 4 * capacity]
                        row.append(at)
                        piece.append(number)
                        start.append(first // 4)
                        length.append(len(part) // 4)
                        ids.append(part)
                own = batch.drop_columns(["_text"]).take(pa.array(row, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=[*own.schema.names, "piece", "start", "length", "ids"],
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{fields}, piece int, start long, length long, ids binary")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Each piece's sequence and offset there, and the number of sequences."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = count = 0  # bit r of rooms: some sequence has room for exactly r tokens
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, count
            count += 1
        bins[i], offsets[i] = chosen, capacity - room
        left = room - length
        if left:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets, count


def sequence_bound(lengths: np.ndarray, capacity: int) -> int:
    """No packing has fewer sequences: the best bound of two families of dual feasible functions."""
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1)
    best = -(-int(counts @ sizes) // capacity)
    tokens, pieces = np.cumsum(counts * sizes), np.cumsum(counts)
    small = np.arange(capacity // 2 + 1)
    # Pieces over capacity - a count as full, those under a as nothing, the rest as they are.
    kept = tokens[capacity - small] - np.where(small > 0, tokens[small - 1], 0)
    best = max(best, int(np.max(pieces[-1] - pieces[capacity - small] + -(-kept // capacity))))
    for k in range(1, 21):
        whole = (k + 1) * sizes
        scaled = np.where(whole % capacity == 0, k * sizes, whole // capacity * capacity)
        best = max(best, -(-int(counts @ scaled) // (k * capacity)))
    return best


def _pack_partition(capacity: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        bins, offsets, count = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, weights=lengths, minlength=count)
        gap = count > sequence_bound(lengths, capacity)
        part = table.column("_part").to_numpy().astype(np.int64)
        new = {
            "sequence_id": pa.array((part << 32) + bins), "offset": pa.array(offsets),
            "_loose": pa.array((filled[bins] < capacity) & gap),
        }
        for name, column in new.items():
            table = table.append_column(name, column)
        return table

    return run


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` of each and its ``offset`` there.

    Needs a column ``length`` of 1 to ``capacity``; all other columns are kept.
    """
    rows = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    parts, first, done = math.ceil(rows.count() / PARTITION_PIECES) or 1, 0, []
    while True:
        dealt = rows.withColumn("_part", (F.pmod(F.xxhash64("_row", F.lit(parts)), F.lit(parts)) + first).cast("int"))
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema.fields)
        packed = stored(
            dealt.groupBy("_part").applyInArrow(
                _pack_partition(capacity), f"{fields}, sequence_id long, offset long, _loose boolean"
            ), "sequences",
        )
        if done:
            before, after = (t.select(F.count_distinct("sequence_id")).first()[0] for t in (loose, packed))
            if after > before:
                done.append(loose)
                break
            if before - after < parts:
                done.append(packed)
                break
        loose = packed.where("_loose")
        if parts == 1 or loose.isEmpty():
            done.append(packed)
            break
        done.append(packed.where("not _loose"))
        rows, first, parts = loose.select(*rows.columns), first + parts, math.ceil(loose.count() / PARTITION_PIECES)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select(*pieces.columns, "sequence_id", "offset")


def packed_texts(docs: DataFrame, tokenizer_path: str, keep: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as pieces of training sequences that can be read out.

    Each row has the document's ``keep`` columns, ``text_id`` (a number for
    each row of ``docs``, so a document that occurs twice has two), ``piece``,
    ``start``, ``length``, the ``sequence_id``, the ``offset`` there and the
    piece's token ``ids``, unsigned 32-bit little-endian numbers. ``text_id``
    and ``piece`` together are unique. A sequence is its pieces' ids in order
    of ``offset``.
    """
    rows = docs.select(*keep, "text", F.monotonically_increasing_id().alias("text_id"))
    # Half the bytes of the ids are zeros, which Zstandard packs a quarter tighter than Snappy.
    pieces = stored(token_pieces(rows, tokenizer_path, [*keep, "text_id"], capacity=capacity), "token-pieces", "zstd")
    # The ids take no part in the packing; they join it at the end.
    places = pack(pieces.select("text_id", "piece", "length"), capacity).drop("length")
    return pieces.join(places.hint("merge"), ["text_id", "piece"]).select(
        *keep, "text_id", "piece", "start", "length", "sequence_id", "offset", "ids"
    )


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every stored document lies in the training sequences."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), default_tokenizer(), ["doc_id"])
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
