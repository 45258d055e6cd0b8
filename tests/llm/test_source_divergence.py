"""Divergence of sources against sums over every term. All texts are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from tests.llm import rows
from vitalrecs.llm import source_divergence as sd


def _terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs: list[tuple]) -> tuple[dict, dict]:
    counts, df = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in docs:
        counts[lang or "", source or ""].update(_terms(text))
        df[lang or ""].update(set(_terms(text)))
    kept = {lang: {t for t, n in found.items() if n >= 3} for lang, found in df.items()}
    counts = {group: Counter({t: n for t, n in c.items() if t in kept[group[0]]}) for group, c in counts.items()}

    def share(count: Counter, lang: str) -> dict:
        return {t: 1 + 10**9 * (count[t] + 1) // (count.total() + len(kept[lang])) for t in kept[lang]}

    def gap(p: int, q: int) -> int:
        return (p - q) ** 2 // q

    between, apart = {}, {}
    for (lang, source), own in counts.items():
        p = share(own, lang)
        for (other_lang, other), theirs in counts.items():
            if other_lang == lang and other != source:
                q = share(theirs, lang)
                between[lang, source, other] = sum(gap(p[t], q[t]) for t in p)
        q = share(sum((c for g, c in counts.items() if g[0] == lang), Counter()), lang)
        apart |= {(lang, source, t): gap(p[t], q[t]) for t in own if p[t] > q[t]}
    return between, apart


def _docs() -> list[tuple]:
    docs = [(i, t, ["en", "de", None, "xx"][i % 7 % 3], s, *rest) for i, t, _, s, *rest in rows.documents(6, 120)]
    docs += [(500, None, "en", "silent", None, None, None), (501, "only here", "xx", "a", None, None, None)]
    return [*docs, (502, "", "xx", "b", None, None, None), (503, "lantern " * 900, "en", "single", None, None, None)]


@pytest.mark.parametrize("cells", [sd.CELLS, 7])  # all sources in one block, one for each block
def test_matches_sums_over_every_term(spark, monkeypatch, cells):
    monkeypatch.setattr(sd, "CELLS", cells)
    docs = _docs()
    found = sd.source_divergence(spark.createDataFrame(docs, rows.SCHEMA))
    for table, expected in zip(found, _expected(docs), strict=True):
        assert {tuple(r)[:3]: r["value"] for r in table.collect()} == expected
        assert table.count() == len(expected)
    assert _expected(docs)[0]["xx", "a", "b"] == 0


def test_empty_table(spark):
    between, apart = sd.source_divergence(spark.createDataFrame([], rows.SCHEMA))
    assert between.count() == apart.count() == 0
