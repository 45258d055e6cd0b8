"""Quality rules for single documents, led by repetition coverage.

A document's words are hashed once; rolling hashes over those give every
n-gram of several lengths, and sorting each length's hashes shows which
n-grams occur again. The rules look at the share of word characters that lie
inside such repeated n-grams or inside repeated lines, beside plain minimum
lengths. Words are runs of characters other than ASCII white space.

A null or empty text has no words, fails the length rule and is not kept.
Repeated rows and documents of any length are judged each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitalrecs.llm.common import utf8
from vitalrecs.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_WORD_PERCENT = 50
# Largest share of word characters inside repeated n-grams, by n-gram length.
MAX_NGRAM_SHARE = {5: 0.45, 7: 0.40, 10: 0.35}
# Largest share of word characters inside lines equal to an earlier line.
MAX_LINE_SHARE = 0.30
SYMBOLS = b"#*$%&|<>"
ROLL = np.uint64(0x9E3779B97F4A7C15)

_FIELDS = [
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
    ("ngram_share", pa.float64()), ("line_share", pa.float64()), ("kept", pa.bool_()),
]
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, ngram_share double, line_share double, kept boolean"
)


def repeated_words(hashes: np.ndarray, length: int) -> np.ndarray:
    """Mask of the words inside n-grams (given by start) that occur at least twice."""
    covered = np.zeros(len(hashes) + length - 1, dtype=bool)
    ranked = np.sort(hashes)
    again = ranked[1:][ranked[1:] == ranked[:-1]]
    if len(again):
        starts = np.flatnonzero(np.isin(hashes, again))
        for shift in range(length):
            covered[starts + shift] = True
    return covered


def measure(text: bytes) -> tuple:
    """The measures and verdicts of one document, in the order of ``MEASURES``."""
    words = text.split()
    n = len(words)
    sizes = np.fromiter(map(len, words), np.int64, n)
    letters = int(sizes.sum())
    # UTF-8 continuation bytes do not start a character.
    continued = int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80))
    symbols = len(text) - len(text.translate(None, SYMBOLS))

    seen: set[bytes] = set()
    dup_lines = dup_line_bytes = 0
    for line in text.split(b"\n"):
        if line in seen:
            dup_lines += 1
            dup_line_bytes += len(b"".join(line.split()))
        elif line and not line.isspace():
            seen.add(line)

    repeats, ngram_share, over = 0, 0.0, False
    rolled = words_hashed = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    for length in range(2, min(n, max(MAX_NGRAM_SHARE)) + 1):
        rolled = rolled[:-1] * ROLL + words_hashed[length - 1 :]
        if length == 3:
            repeats = int(np.count_nonzero(repeated_words(rolled, 3)))
            if not repeats:
                break  # no longer n-gram can repeat either
        elif length in MAX_NGRAM_SHARE:
            share = float(sizes[repeated_words(rolled, length)].sum()) / max(letters, 1)
            ngram_share = max(ngram_share, share)
            over = over or share > MAX_NGRAM_SHARE[length]
    line_share = dup_line_bytes / max(letters, 1)
    failed = n < MIN_WORDS or 100 * repeats > MAX_REPEAT_WORD_PERCENT * n
    kept = not (failed or over or line_share > MAX_LINE_SHARE)
    return n, letters - continued, symbols, dup_lines, repeats, failed, ngram_share, line_share, kept


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [measure(text.as_py()) for text in batch.column(batch.num_columns - 1)]
        columns = list(zip(*rows, strict=True)) or [[]] * len(_FIELDS)
        arrays = [pa.array(c, type=t) for c, (_, t) in zip(columns, _FIELDS, strict=True)]
        kept = list(batch.schema)[:-1]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *arrays], names=[*(f.name for f in kept), *(n for n, _ in _FIELDS)]
        )


def quality_measures(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of every document with its measures and the verdict ``kept``.

    ``keep`` must not name a column of ``MEASURES``.
    """
    rows = docs.select(*keep, utf8(text).alias("_utf8"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(_measure_batches, f"{fields}, {MEASURES}")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every stored document."""
    return quality_measures(read_table(spark, data_dir, "documents"), ["doc_id"])
