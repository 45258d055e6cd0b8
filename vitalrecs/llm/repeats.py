"""Removing passages that repeat across documents, to the byte.

A byte goes if it lies in a string of ``length`` bytes (50 by default) that
also starts in a document with a smaller id. The method is sample suffix
sorting with induction, spread over the cluster:

1. *Sample.* Each string of 50 bytes is represented by the smallest hash among
   its 20-byte substrings, a choice that depends on its content alone.
   Neighbouring strings mostly share their representative, so only about one
   suffix in 16 has to be sorted. Such a *run* of strings is described by its
   representative and by a digest of all the bytes it spans.
2. *Sort.* Runs are dealt out by representative and sorted there; neighbours
   with an equal representative have at least 20 bytes in common. A run whose
   whole span also occurs in a document with a smaller id is decided.
3. *Induce.* Only for runs that share the representative but not the span are
   the single strings compared, again dealt out and sorted by content.
4. *Cut.* Every document gets its decided runs and strings back and drops the
   bytes they cover.

Runs with the same span in one batch of documents are decided in place, and
only the first is sent on. Where a batch has many different spans for one
representative, two of them, from different documents if there are such, go to
its sorting task and the others are dealt out by span. A passage that a third of all documents share thus reaches a
sorting task a few times a batch, not once a document.

Numbers travel between tasks as packed arrays, one row for each pair of a
batch and a destination.

Texts are UTF-8 bytes; a null text is empty. Texts under 50 bytes never lose
anything. Rows with the same id never count as smaller than each other, and a
null id counts as the largest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrecs.llm.common import stored, utf8
from vitalrecs.sources.tables import read_table

LENGTH = 50
SAMPLE = 20
STEP_BYTES = 256 << 10
GATHER_BYTES = 16 << 20
SORT_BYTES = 32 << 20
CUT_BYTES = 6 << 20
MANY_SPANS = 8
NO_ID = (1 << 63) - 1
BASE = 0x9E3779B97F4A7C15
OCTETS = np.random.default_rng(50).integers(0, 1 << 64, 256, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """A bijection that spreads similar numbers."""
    mixed = values >> np.uint64(32)
    mixed ^= values
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of ``BASE`` and of its inverse modulo 2^64."""
    if len(_POWERS[0]) < count:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(count, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0], _POWERS[1]


_POWERS = [np.empty(0, np.uint64), np.empty(0, np.uint64)]


def sample_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` values, by doubling."""
    count, joined, done, size = len(values) - length + 1, None, 0, 1
    while True:
        if length & size:  # the parts of a run, shortest first
            part = values[done : done + count]
            joined = part if joined is None else joined * np.uint64(pow(BASE, size, 1 << 64)) + part
            done += size
        if 2 * size > length:
            return _mixed(joined)
        longer = values[:-size] * np.uint64(pow(BASE, size, 1 << 64))
        longer += values[size:]
        values, size = longer, 2 * size


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class Runs:
    """The runs of a batch of texts.

    ``doc`` is the text's number in the batch, ``first`` and ``last`` the
    places of the run's first and last string in ``data``, ``key`` the shared
    representative and ``span`` the digest of the bytes the run covers.
    """

    def __init__(self, texts: list[bytes], length: int = LENGTH, sample: int = SAMPLE):
        self.length = length
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        if len(self.data) < length:
            self.doc = self.first = self.last = np.empty(0, np.int64)
            self.key = self.span = np.empty(0, np.uint64)
            return
        values = OCTETS[self.data]
        least = sliding_minimum(sample_hashes(values, sample), length - sample + 1)
        values *= _powers(len(values))[0][: len(values)]
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=self.sums[1:])
        new = np.empty(len(least), bool)
        new[0] = True
        np.not_equal(least[1:], least[:-1], out=new[1:])
        long = sizes >= length
        new[self.starts[long]] = True
        past = self.ends[long] - length + 1
        new[past[past < len(new)]] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(new)) - 1
        if (last - first).max() >= length:  # periodic text: cut, so that two strings still span a run
            pieces = (last - first) // length + 1
            part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first, last = np.repeat(first, pieces) + part * length, np.repeat(last, pieces)
            last = np.minimum(last, first + length - 1)
        doc = np.searchsorted(self.ends, first, side="right")
        inside = last + length <= self.ends[doc]
        self.doc, self.first, self.last = doc[inside], first[inside], last[inside]
        self.key = least[self.first]
        ends = self.strings(self.last) + (self.last - self.first).astype(np.uint64)
        self.span = _mixed(self.strings(self.first) * np.uint64(BASE) + _mixed(ends))

    def strings(self, at: np.ndarray) -> np.ndarray:
        """The hashes of the strings of ``length`` bytes that start at the given places."""
        return (self.sums[at + self.length] - self.sums[at]) * _powers(len(self.data))[1][at]


# What a packed row says about its documents' runs or strings.
SORT, SPREAD, COVERED, OPEN, STRING = range(5)
PACKED = pa.schema([
    ("state", pa.int32()), ("place", pa.int32()), ("docs", pa.binary()), ("keys", pa.binary()), ("spans", pa.binary()),
])
PACKED_DDL = "state int, place int, docs binary, keys binary, spans binary"


def _packed(state: int, places: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each place with the values that go there."""
    order = np.argsort(places, kind="stable")
    places = places[order]
    starts = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1]))) if len(places) else places
    ends = np.append(starts[1:], len(places))
    packed = [
        pa.array([part[a:b].tobytes() for a, b in zip(starts, ends, strict=False)], pa.binary())
        for part in (column[order] for column in columns)
    ]
    while len(packed) < 3:
        packed.append(pa.array([b""] * len(packed[0]), pa.binary()))
    where = pa.array(places[starts].astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(where), state, np.int32)), where, *packed], schema=PACKED)


def _unpacked(table: pa.Table, column: str, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Mask of the sorted rows that differ from the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = False
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def _group_least(new: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each row of sorted groups, the group's first document."""
    return docs[np.flatnonzero(new)][np.cumsum(new) - 1]


def _steps(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``limit`` bytes."""
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def _sizes(texts: pa.Array) -> np.ndarray:
    return pa.compute.binary_length(texts).to_numpy(zero_copy_only=False)


def _sample(length: int, sorters: int, cutters: int) -> Callable:
    """Step 1: the runs of all documents, decided within a batch where possible."""

    def send(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        docs, keys, spans = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.lexsort((docs, spans, keys))
        new = _firsts(keys[order], spans[order])
        again = np.sort(order[docs[order] > _group_least(new, docs[order])])
        yield _packed(COVERED, docs[again] % cutters, docs[again], spans[again])
        order = order[new]
        starts = np.flatnonzero(_firsts(keys[order]))
        counts = np.diff(np.append(starts, len(order)))
        # Of many spans, two are sorted: of different documents if possible, as that keeps the representative open.
        group, owners, second = np.repeat(np.arange(len(starts)), counts), docs[order], starts + 1
        others = np.flatnonzero(owners != owners[starts][group])
        others = others[_firsts(group[others])]
        second[group[others]] = others
        at = np.arange(len(order))
        spread = (counts[group] > MANY_SPANS) & (at != starts[group]) & (at != second[group])
        for state, mask, by in ((SORT, ~spread, keys), (SPREAD, spread, spans)):
            sent = np.sort(order[mask])  # neighbours in a document stay together: that packs well
            yield _packed(state, (by[sent] % np.uint64(sorters)).astype(np.int64), docs[sent], keys[sent], spans[sent])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, gathered = [], 0
        for batch in batches:
            ids, texts = batch.column("_doc").to_numpy(), batch.column("_utf8")
            for low, high in _steps(_sizes(texts), STEP_BYTES):
                runs = Runs(texts[low:high].to_pylist(), length)
                parts.append((ids[low:high][runs.doc], runs.key, runs.span))
                gathered += len(runs.data)
                if gathered > GATHER_BYTES:
                    yield from send(parts)
                    parts, gathered = [], 0
        if parts:
            yield from send(parts)

    return run


def _sort_runs(cutters: int) -> Callable[[pa.Table], pa.Table]:
    """Step 2: which runs a smaller document covers, and which ones stay open."""

    def run(table: pa.Table) -> pa.Table:
        state = table.column("state")[0].as_py()
        if state == COVERED:
            return table
        docs, keys, spans = _unpacked(table, "docs", np.int64), _unpacked(table, "keys"), _unpacked(table, "spans")
        if state == SORT:  # runs whose representative occurs in one document only are done
            order = np.argsort(keys)
            docs, keys, spans = docs[order], keys[order], spans[order]
            starts = np.flatnonzero(_firsts(keys))
            apart = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts)
            shared = np.repeat(apart, np.diff(np.append(starts, len(keys))))
            docs, keys, spans = docs[shared], keys[shared], spans[shared]
        order = np.lexsort((docs, spans, keys))
        docs, keys, spans = docs[order], keys[order], spans[order]
        new = _firsts(keys, spans)
        covered = docs > _group_least(new, docs)
        left = ~covered
        if state == SORT and len(keys):  # a single span leaves its first document nothing to compare with
            starts = np.flatnonzero(_firsts(keys))
            several = np.add.reduceat(new.astype(np.int64), starts) > 1
            left &= np.repeat(several, np.diff(np.append(starts, len(keys))))
        return pa.Table.from_batches([
            _packed(COVERED, docs[covered] % cutters, docs[covered], spans[covered]),
            _packed(OPEN, docs[left] % cutters, docs[left], spans[left]),
        ])

    return run


def _marks(docs: np.ndarray, spans: np.ndarray) -> np.ndarray:
    return _mixed(docs.astype(np.uint64) + np.uint64(BASE)) ^ spans


def _matching_runs(
    ids: np.ndarray, texts: pa.ChunkedArray, marks: np.ndarray, of: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, Runs, np.ndarray]]:
    """The runs that ``marks`` names, for the documents ``of``: rows, their runs, and the mask of those named."""
    rows = np.flatnonzero(np.isin(ids, of))
    chosen = texts.take(pa.array(rows))
    for low, high in _steps(_sizes(chosen), STEP_BYTES):
        runs = Runs(chosen[low:high].to_pylist(), length)
        yield rows[low:high], runs, np.isin(_marks(ids[rows[low:high]][runs.doc], runs.span), marks)


def _open_strings(length: int, sorters: int, cutters: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Step 3: the strings of open runs, decided within a batch where possible."""

    def run(docs: pa.Table, notes: pa.Table) -> pa.Table:
        ids = docs.column("_doc").to_numpy()
        of = _unpacked(notes, "docs", np.int64)
        marks, parts = _marks(of, _unpacked(notes, "keys")), []
        for rows, runs, named in _matching_runs(ids, docs.column("_utf8"), marks, of, length):
            first, count = runs.first[named], runs.last[named] - runs.first[named] + 1
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            doc = np.repeat(runs.doc[named], count)
            parts.append((ids[rows][doc], runs.strings(at), (at - runs.starts[doc]).astype(np.uint32)))
        if not parts:
            return PACKED.empty_table()
        owner, strings, at = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.lexsort((owner, strings))
        known = owner[order] > _group_least(_firsts(strings[order]), owner[order])
        again, left = np.sort(order[known]), np.sort(order[~known])
        return pa.Table.from_batches([
            _packed(STRING, owner[again] % cutters, owner[again], at[again], strings[again]),
            _packed(SORT, (strings[left] % np.uint64(sorters)).astype(np.int64), owner[left], at[left], strings[left]),
        ])

    return run


def _sort_strings(cutters: int) -> Callable[[pa.Table], pa.Table]:
    """The strings that start in a smaller document too."""

    def run(table: pa.Table) -> pa.Table:
        if table.column("state")[0].as_py() == STRING:
            return table
        docs, at = _unpacked(table, "docs", np.int64), _unpacked(table, "keys", np.uint32)
        strings = _unpacked(table, "spans")
        order = np.lexsort((docs, strings))
        docs, strings, at = docs[order], strings[order], at[order]
        again = docs > _group_least(_firsts(strings), docs)
        return pa.Table.from_batches([_packed(STRING, docs[again] % cutters, docs[again], at[again], strings[again])])

    return run


def _rows_of_strings(
    ids: np.ndarray, texts: pa.Array, sizes: np.ndarray, of: np.ndarray, at: np.ndarray, strings: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """The rows that strings given by document and place belong to, and their places.

    Where several rows share an id, a string belongs to those that hold it there.
    """
    order = np.argsort(ids, kind="stable")
    ranked = ids[order]
    low, high = np.searchsorted(ranked, of), np.searchsorted(ranked, of, side="right")
    rows, places = [order[low[high - low == 1]]], [at[high - low == 1]]
    shared = high - low > 1
    for doc in np.unique(of[shared]):
        mine = of == doc
        for row in np.flatnonzero(ids == doc):
            runs = Runs([texts[int(row)].as_py()], length)
            fits = np.flatnonzero(mine & (at + length <= sizes[row]))
            held = fits[runs.strings(at[fits]) == strings[fits]] if len(fits) else fits
            rows.append(np.full(len(held), row))
            places.append(at[held])
    return np.concatenate(rows), np.concatenate(places)


def _cut(length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Step 4: the documents without the bytes that decided runs and strings cover."""

    def run(docs: pa.Table, notes: pa.Table) -> pa.Table:
        ids, texts = docs.column("_doc").to_numpy(), docs.column("_utf8").combine_chunks()
        states = notes.column("state").to_numpy()
        runs_of, strings_of = notes.filter(pa.array(states == COVERED)), notes.filter(pa.array(states == STRING))
        sizes = _sizes(texts)
        ends = np.cumsum(sizes)
        change = np.zeros(int(sizes.sum()) + 1, np.int32)  # +1 where a covered string starts, -1 past its end
        of = _unpacked(runs_of, "docs", np.int64)
        marks = _marks(of, _unpacked(runs_of, "keys"))
        for rows, runs, named in _matching_runs(ids, texts, marks, of, length):
            base = (ends - sizes)[rows][runs.doc[named]] - runs.starts[runs.doc[named]]
            np.add.at(change, base + runs.first[named], 1)
            np.add.at(change, base + runs.last[named] + length, -1)
        of, at = _unpacked(strings_of, "docs", np.int64), _unpacked(strings_of, "keys", np.uint32).astype(np.int64)
        row, at = _rows_of_strings(ids, texts, sizes, of, at, _unpacked(strings_of, "spans"), length)
        start = (ends - sizes)[row] + at
        np.add.at(change, start, 1)
        np.add.at(change, start + length, -1)
        gone = np.cumsum(change[:-1]) > 0
        removed, spans, kept = [], [], []
        for text, low, high in zip(texts, (ends - sizes).tolist(), ends.tolist(), strict=True):
            mask = gone[low:high]
            count = int(np.count_nonzero(mask))
            removed.append(count)
            spans.append(int(np.count_nonzero(mask[1:] & ~mask[:-1])) + int(mask[0]) if count else 0)
            data = text.as_py()
            kept.append(np.frombuffer(data, np.uint8)[~mask].tobytes() if count else data)
        out = docs.drop_columns(["_doc", "_utf8", "_place"])
        for name, values, kind in (
            ("n_bytes", sizes, pa.int64()), ("n_removed", removed, pa.int64()),
            ("n_spans", spans, pa.int64()), ("kept", kept, pa.binary()),
        ):
            out = out.append_column(name, pa.array(values, kind))
        return out

    return run


def _next_prime(number: int) -> int:
    while any(number % d == 0 for d in range(2, math.isqrt(number) + 1)):
        number += 1
    return number


def remove_repeats(
    docs: DataFrame, keep: list[str], id_column: str = "doc_id", text: str = "text", length: int = LENGTH
) -> DataFrame:
    """The ``keep`` columns of every document and what is left of its text.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept``, the remaining bytes, which may end or begin inside a character.
    """
    data = utf8(text)
    total = docs.agg(F.sum(F.octet_length(data))).first()[0] or 0
    sorters, cutters = total // SORT_BYTES + 1, _next_prime(total // CUT_BYTES + 2)
    owner = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("_doc")
    texts = docs.select(owner, data.alias("_utf8"))
    placed = docs.select(*keep, owner, data.alias("_utf8")).withColumn(
        "_place", F.pmod("_doc", F.lit(cutters)).cast("int")
    )
    runs = stored(
        texts.mapInArrow(_sample(length, sorters, cutters), PACKED_DDL)
        .groupBy("state", "place").applyInArrow(_sort_runs(cutters), PACKED_DDL), "runs",
    )
    strings = stored(
        placed.select("_doc", "_utf8", "_place").groupBy("_place")
        .cogroup(runs.where(F.col("state") == OPEN).groupBy("place"))
        .applyInArrow(_open_strings(length, sorters, cutters), PACKED_DDL)
        .groupBy("state", "place").applyInArrow(_sort_strings(cutters), PACKED_DDL), "strings",
    )
    notes = runs.where(F.col("state") == COVERED).unionByName(strings)
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema.fields)
    return placed.groupBy("_place").cogroup(notes.groupBy("place")).applyInArrow(
        _cut(length), f"{fields}n_bytes long, n_removed long, n_spans long, kept binary"
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every stored document repeats an earlier one, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"), ["doc_id"])
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
