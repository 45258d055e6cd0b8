"""Source mixing, packing and sharding keep their promises on small tables."""

from __future__ import annotations

import glob
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, documents
from vitalrecs.llm import mixing, packing, sharding
from vitalrecs.storage import shared_dir


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 16)
    docs = spark.createDataFrame(documents(), SCHEMA)
    mixed = mixing.mixed_documents(docs).collect()
    assert mixing.mixed_documents(docs).columns == docs.columns
    sizes, taken, texts = defaultdict(int), defaultdict(int), defaultdict(int)
    for row in documents():
        sizes[row[3]] += len((row[1] or "").split())
        texts[row[0]] += len((row[1] or "").split())
    for row in mixed:
        taken[row["source"]] += len(row["text"].split())
        texts[row["doc_id"]] -= len(row["text"].split()) / 3
    assert min(texts.values()) > -0.01  # nothing more than three times
    weights = {name: 1 + i % 3 for i, name in enumerate(["books", "news", "web", None])}
    targets, free = {}, dict(weights)
    while free:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(free.values())
        over = [s for s, w in free.items() if w * level > 3 * sizes[s]]
        targets |= {s: 3 * sizes[s] for s in over or free} if over else {s: w * level for s, w in free.items()}
        free = {s: w for s, w in free.items() if s not in targets}
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.03 * target + 32


def test_permutation_visits_every_block_once():
    for size in (1, 2, 5, 64, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 7)) == list(range(size))
    assert mixing.cut_words("a  bé\n c d ".encode(), [(1, 2), (3, 1)]) == "bé\n c d "


def test_best_fit_and_bound():
    rng = np.random.default_rng(4)
    for _ in range(50):
        lengths = rng.integers(1, 101, rng.integers(1, 200))
        bins, offsets, count = packing.best_fit_decreasing(lengths, 100)
        assert packing.sequence_bound(lengths, 100) <= count == len(set(bins))
        for b in range(count):
            at = 0
            for offset, length in sorted(zip(offsets[bins == b], lengths[bins == b], strict=True)):
                assert offset == at
                at += length
            assert at <= 100
    assert packing.sequence_bound(np.array([51] * 9), 100) == 9


def test_pieces_cover_documents_and_fill_sequences(spark, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    monkeypatch.setattr(packing, "PARTITION_PIECES", 20)
    docs = spark.createDataFrame(documents(), SCHEMA)
    rows = packing.pack(packing.token_pieces(docs, path, ["doc_id"], capacity=256), 256).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    want = defaultdict(list)
    for row in documents():
        want[row[0]] = plain.encode(row[1] or "", add_special_tokens=False).ids + [0]
    repeated = next(d for d in want if len(ids[d]) == 2 * len(want[d]))
    assert {d: i for d, i in ids.items() if d != repeated} == {d: i for d, i in want.items() if d != repeated}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256


def test_special_strings_are_special_tokens():
    path = packing.default_tokenizer()
    plain = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    # Made-up texts around the vocabulary's own control strings.
    texts = ["a <|startoftext|> b", "x<|endoftext|><|endoftext|>é y", "<|STARTOFTEXT|> <|end", "", "<|endoftext|>"]
    encoded = packing.WordEncoder(path).encode(texts)
    assert [np.frombuffer(e, "<u4").tolist() for e in encoded] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_loose_pieces_never_meet_in_one_partition(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_PIECES", 500)
    # 21 pieces of 95 tokens fill a sequence but for 53, which no bound can certify.
    pieces = spark.range(10_000).select("id", F.lit(95).cast("long").alias("length"))
    packed = packing.pack(pieces).groupBy("sequence_id").count().collect()
    assert sum(r["count"] for r in packed) == 10_000 and len(packed) <= 10_000 / 21 + 21
    parts = defaultdict(int)
    for r in packed:
        parts[r["sequence_id"] >> 32] += r["count"]
    assert len(parts) >= 20 and max(parts.values()) < 700


def test_shards_keep_equal_texts_together(spark):
    rows = documents()
    placed = sharding.shard_texts(spark.createDataFrame(rows, SCHEMA), 5).collect()
    by_text, slots = defaultdict(set), defaultdict(list)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in placed:
        by_text[texts[r["doc_id"]]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert len(placed) == len(rows) and all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_cuts_are_minimax():
    def best(sizes: list[int], shards: int) -> int:
        if shards == 1:
            return sum(sizes)
        return min(max(sum(sizes[:i]), best(sizes[i:], shards - 1)) for i in range(len(sizes) + 1))

    rng = np.random.default_rng(5)
    for _ in range(40):
        sizes = rng.integers(0, 20, rng.integers(1, 9))
        ends = sharding.minimax_cuts(sizes, 3)
        parts = [int(sizes[a:b].sum()) for a, b in zip([0, *ends], ends, strict=False)]
        assert sum(parts) == sizes.sum() and max(parts) == best(sizes.tolist(), 3)


def test_a_large_group_leaves_the_other_shards_even():
    rng = np.random.default_rng(6)
    for large in ([30_000], [0], [59_999], [9_000, 50_000], [20_000, 20_001, 40_000]):
        sizes = rng.integers(50, 150, 60_000)
        sizes[large] = sizes.sum() // 2
        ends = sharding.minimax_cuts(sizes, 24)
        parts = [int(sizes[a:b].sum()) for a, b in zip([0, *ends], ends, strict=False)]
        assert len(parts) == 24 and sum(parts) == sizes.sum() and max(parts) == sizes.max()
        others = sorted(parts)[: -len(large)]
        assert min(others) > 0.7 * max(others)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the folder of the tokenizer file")
def test_token_ids_wait_on_disk_in_tight_files(spark):
    before = set(glob.glob(f"{shared_dir(spark)}/outputs/token-pieces-*"))
    packed = packing.packed_texts(spark.createDataFrame(documents(), SCHEMA), packing.default_tokenizer(), ["doc_id"])
    assert {r[0] for r in packed.select("doc_id").collect()} == {d[0] for d in documents()}
    (folder,) = set(glob.glob(f"{shared_dir(spark)}/outputs/token-pieces-*")) - before
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{folder}/*.parquet")]
    assert {m.row_group(g).column(0).compression for m in files for g in range(m.num_row_groups)} == {"ZSTD"}
