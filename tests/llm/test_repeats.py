"""Removal of repeated passages against brute force over all strings."""

from __future__ import annotations

import random
from string import ascii_lowercase

from tests.llm.rows import SCHEMA, documents
from vitalrecs.llm import repeats


def plain_rest(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    first: dict[bytes, int] = {}
    for doc, text in texts:
        for at in range(len(text) - length + 1):
            part = text[at : at + length]
            first[part] = min(first.get(part, doc), doc)
    out = []
    for doc, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < doc:
                gone[at : at + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        out.append((doc, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    return sorted(out)


def test_matches_brute_force(spark, monkeypatch):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = plain_rest(rows, 50)
    assert sum(r[2] for r in want) > 1000
    assert sorted((*r[:4], bytes(r[4])) for r in repeats.remove_repeats(docs, ["doc_id"]).collect()) == want
    # Small batches and many sorting tasks must not change anything.
    for name in ("GATHER_BYTES", "SORT_BYTES", "CUT_BYTES"):
        monkeypatch.setattr(repeats, name, 4000)
    monkeypatch.setattr(repeats, "MANY_SPANS", 2)
    assert sorted((*r[:4], bytes(r[4])) for r in repeats.remove_repeats(docs, ["doc_id"]).collect()) == want


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA), ["doc_id"]).count() == 0


def test_phrase_in_many_contexts_of_one_document(spark):
    draw = random.Random(5)

    def words(count: int) -> str:
        return " ".join("".join(draw.choices(ascii_lowercase, k=6)) for _ in range(count))

    # Made-up texts: the later document repeats a line of the earlier one twelve times.
    rows = []
    for doc in range(0, 20, 2):
        line = words(10)
        rows.append((doc, f"{words(12)} {line} {words(12)}"))
        rows.append((doc + 1, " ".join(f"{words(12)} {line}" for _ in range(12))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = repeats.remove_repeats(docs, ["doc_id"]).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in found) == plain_rest(rows, 50)
