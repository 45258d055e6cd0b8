"""Dependencies between codes against counting every set of codes directly."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa

from vitalrecs.operators import dependencies as dep


def _brute_force(rows: list[tuple], codes: tuple[str, ...]) -> set[tuple]:
    found = {}
    for size in (1, 2, 3):
        for known in combinations(range(len(codes)), size):
            for other in set(range(len(codes))) - set(known):
                values, n = defaultdict(Counter), 0
                for row in rows:
                    if all(row[i] is not None for i in (*known, other)):
                        values[tuple(row[i] for i in known)][row[other]] += 1
                        n += 1
                exceptions = n - sum(max(c.values()) for c in values.values())
                smaller = any((part, other) in found for k in range(1, size) for part in combinations(known, k))
                if n and 100 * exceptions <= n and not smaller:
                    found[known, other] = (n, exceptions)
    return {(",".join(codes[i] for i in known), codes[other], *figures) for (known, other), figures in found.items()}


def _rows(n: int) -> list[tuple]:
    """Made-up codes: b follows from a and text from a and c with rare errors, sum from three codes, gone is never stated."""
    rng = random.Random(3)
    rows = []
    for _ in range(n):
        a, c, d = rng.randrange(6), rng.randrange(4), rng.randrange(3)
        b = a // 2 if rng.random() > 0.008 else rng.randrange(3)
        text = None if rng.random() < 0.05 else f"{a * c % 5} "[: rng.choice((1, 2, 2)) if a == 5 and c == 3 and d == 0 else 2]
        rows.append((a, b, c, d, text, (a + c + d) % 4, None))
    return rows


def test_finds_exactly_the_smallest_sets(spark, monkeypatch):
    codes = ("a", "b", "c", "d", "text", "sum", "gone")
    monkeypatch.setattr(dep, "BLOCK_ROWS", 300)
    for n in (3000, 40):
        rows = _rows(n)
        frame = spark.createDataFrame(rows, "a int, b int, c int, d int, text string, sum int, gone string")
        found = {tuple(r) for r in dep.dependencies(frame.repartition(3), codes).collect()}
        assert found == _brute_force(rows, codes)
        assert any(determined == "sum" for _, determined, *_ in found)
    assert dep.dependencies(frame.limit(0), codes).count() == 0


def test_hopeless_sets_are_counted_in_few_blocks(monkeypatch):
    """Codes that have nothing to do with each other are ruled out by the first blocks, however many follow."""
    rng = np.random.default_rng(5)
    batches = [pa.RecordBatch.from_pydict({c: rng.integers(0, 9, 500) for c in "abc"}) for _ in range(80)]
    rules, counted = [((0,), 1), ((0, 1), 2)], []
    count = dep.block_exceptions
    monkeypatch.setattr(dep, "block_exceptions", lambda *a: counted.append(len(a[0])) or count(*a))
    found = dep.exceptions_in_blocks(iter(batches), rules, 1, 1000)
    assert (100 * found > 80 * 500).all()
    assert sum(counted) <= 0.1 * len(rules) * 80 * 500
