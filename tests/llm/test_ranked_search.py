"""Ranked search against scores of every document. All texts are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm import rows
from vitalrecs.llm import ranked_search as rs

QUERY_SCHEMA = "item_id string, text string, score long"


def _terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs: list[tuple], queries: list[tuple], top: int) -> set[tuple]:
    counts = [(d[0], Counter(_terms(d[1]))) for d in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * k + 1))) for t, k in df.items()}
    out = set()
    for item in {q[0] for q in queries}:
        terms = {t for q in queries if q[0] == item for t in _terms(q[1])}
        scores = []
        for doc, c in counts:
            m = 100 - 50 + 50 * c.total() * n // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            if score and doc is not None:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return out


def _tables() -> tuple[list[tuple], list[tuple]]:
    docs = rows.documents(7, 150) + [(None, "harbour opal 9x", None, None, None, None, None)]
    queries = [("a", docs[3][1], 1), ("b", "Harbour, LANTERN; opal!", 1), ("b", "quarry", 1), ("c", "9x ééé", 2), ("d", None, 2)]
    return docs, [*queries, ("e", "...", 2), ("f", "unheard of", 2), (None, "thistle the and", 3)]


@pytest.mark.parametrize("block_terms", [rs.BLOCK_TERMS, 10])  # one pass, several passes
def test_matches_scores_of_every_document(spark, monkeypatch, block_terms):
    monkeypatch.setattr(rs, "BLOCK_TERMS", block_terms)
    docs, queries = _tables()
    found = rs.ranked_search(spark.createDataFrame(docs, rows.SCHEMA), spark.createDataFrame(queries, QUERY_SCHEMA), 20).collect()
    assert {tuple(r) for r in found} == _expected(docs, queries, 20)
    assert len(found) == len(_expected(docs, queries, 20))


def test_bounds_spare_visits():
    rng = np.random.default_rng(1)
    m = np.repeat(np.arange(50, 4050, 40), 10)
    index = rs.StratifiedIndex(m, np.full(1000, 2), np.tile([0, 1], 1000), rng.integers(1, 4, 2000), np.array([900, 400]))
    ranking = rs.Ranking(10)
    assert rs.rank_batch(index, np.arange(1000), np.array([0, 1]), ranking) < 50
    scores = index.scores(index.entries(np.array([0, 1])), np.ones(100, dtype=bool))
    assert ranking.ids.tolist() == np.lexsort((np.arange(1000), -scores))[:10].tolist()


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([], rows.SCHEMA), spark.createDataFrame(_tables()[1], QUERY_SCHEMA)
    assert rs.ranked_search(docs, queries).count() == 0
    assert rs.ranked_search(spark.createDataFrame(_tables()[0], rows.SCHEMA), queries.limit(0)).count() == 0
