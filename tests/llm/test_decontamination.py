"""Benchmark passages in documents against a search of every window. All texts are made up."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.llm import rows
from vitalrecs.llm import decontamination as dec

ITEM_SCHEMA = "item_id long, text string, doc_id long"


def _words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(texts: list, items: list[tuple]) -> list[tuple]:
    windows = {}
    for item, text, _ in items:
        words = _words(text)
        size = min(len(words), dec.WINDOW)
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    out = []
    for doc_id, text in texts:
        words, hit, found = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if names := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= names
        out.append((doc_id, len(words), len(hit), len(found), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=repr)


def _found(docs, items) -> list[tuple]:
    return sorted((tuple(r) for r in dec.contaminated_documents(docs, items).collect()), key=repr)


def _items(docs: list[tuple]) -> list[tuple]:
    long, other = _words(docs[0][1]), [d[1] for d in docs if d[1] and len(d[1]) > 500]
    return [
        (7, " ".join(long[:25]).upper(), 1), (70, " ".join(long[3:16]), 1), (8, other[1][100:400], 2),
        (9, other[2][50:130], 2), (9, other[3][50:300], 2), (None, other[4][:200], 3), (10, "harbour lantern", 3),
        (11, "OPAL!", 4), (12, "nowhere to be found", 4), (13, None, 5), (14, "...", 5), (15, "the the the the the the the the the the the", 5),
        (15, "the the the the the the the the the the the", 5),
    ]


def test_matches_a_search_of_every_window(spark, monkeypatch):
    texts = rows.documents(3) + [(900, "The THE the " * 20, None, None, None, None, None)]
    texts.sort(key=lambda r: -len(_words(r[1])))
    items = _items(texts)
    docs, bench = spark.createDataFrame(texts, rows.SCHEMA), spark.createDataFrame(items, ITEM_SCHEMA)
    expected = _expected([r[:2] for r in texts], items)
    assert _found(docs, bench) == expected
    assert sum(r[2] > 0 for r in expected) > 10
    monkeypatch.setattr(dec, "BLOCK_WINDOWS", 20)  # several passes
    assert _found(docs, bench) == expected


def test_winnowing_keeps_few_fingerprints(spark):
    docs = spark.createDataFrame(rows.documents(4), rows.SCHEMA).select(dec.words_of("text").alias("_words"))
    runs = dec.with_window_runs(docs.where(F.size("_words") > 100), [dec.WINDOW])
    n_words, n_runs = runs.agg(F.sum(F.size("_words")), F.sum(F.size("_runs"))).first()
    assert n_runs < 0.4 * n_words


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame(rows.documents(5), rows.SCHEMA), spark.createDataFrame([], ITEM_SCHEMA)
    assert {r[2:4] for r in _found(docs, bench)} == {(0, 0)}
    assert _found(docs.limit(0), spark.createDataFrame([(1, "one two", 1)], ITEM_SCHEMA)) == []
