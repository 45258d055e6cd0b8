"""SimHash fingerprints, links and components against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.rows import SCHEMA, documents
from vitalrecs.llm.components import connected_components
from vitalrecs.llm.simhash import MAX_BITS, MAX_LIST, _pair, near_duplicates, near_links


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(values: list[int], max_bits: int) -> dict[int, int]:
    parent = {v: v for v in values}

    def find(v: int) -> int:
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= max_bits:
                parent[find(a)] = find(b)
    return {v: find(v) for v in values}


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def test_components_match_brute_force(spark):
    rows = documents()
    prints = [(r[0], plain_fingerprint(r[1])) for r in rows]
    root = roots(sorted({p for _, p in prints}), 4)
    least = defaultdict(lambda: 1 << 62)
    for doc, p in prints:
        least[root[p]] = min(least[root[p]], doc)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted((d, signed(p), least[root[p]]) for d, p in prints)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_lists_give_the_same_groups(spark):
    rng = random.Random(2)
    center = rng.getrandbits(64)
    values = {center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(60)}
    values |= {rng.getrandbits(64) for _ in range(60)}
    table = spark.createDataFrame([(signed(v),) for v in values], "simhash long")
    for max_bits in (3, 4):
        root = roots(sorted(values), max_bits)
        want = defaultdict(set)
        for v in values:
            want[root[v]].add(signed(v))
        for max_list in (512, 4):
            got = defaultdict(set)
            for node, first in connected_components(near_links(table, max_bits, max_list)).collect():
                got[first].add(node)
            assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


@pytest.mark.parametrize("ahead", [2 * MAX_LIST, 2 * MAX_LIST + 1, 2 * MAX_LIST + 2])
def test_long_list_over_two_batches_stays_long(ahead):
    values = np.arange(ahead + 5)
    batches = [
        pa.RecordBatch.from_arrays([pa.array(np.zeros(len(part), np.int64)), pa.array(part)], ["key", "value"])
        for part in (values[:ahead], values[ahead:])
    ]
    found = pa.Table.from_batches(_pair(MAX_BITS, MAX_LIST)(iter(batches)))
    assert found.column("b").null_count == len(found)
    assert found.column("a").to_pylist() == values.tolist()


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(300, 301)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {
        *((i, 0) for i in range(201)), (300, 300), (301, 300)
    }
