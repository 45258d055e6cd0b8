"""The pipeline's stages over odd rows and over an empty table."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents
from vitalrecs.llm import packing


@pytest.mark.parametrize("rows", [documents(), []], ids=["odd", "empty"])
def test_stages(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, SCHEMA)
    columns = docs.columns
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        counts.append(docs.count())
        assert docs.columns == columns or name == "packing"
    if rows:
        assert len(rows) > counts[0] > counts[1] >= counts[2] > 0 and counts[4] > 0
        tokenizer = Tokenizer.from_file(packing.default_tokenizer())
        mixed = [r["text"] for r in spark.read.parquet(str(tmp_path / "source_mix")).collect()]
        tokens = [[*tokenizer.encode(text, add_special_tokens=False).ids, packing.SEPARATOR_ID] for text in mixed]
        assert _read_back(docs.collect()) == sorted(tokens)


def _read_back(pieces: list) -> list[list[int]]:
    """The token ids of every text, read back from the training sequences."""
    assert len({(r["text_id"], r["piece"]) for r in pieces}) == len(pieces)
    sequences, texts = defaultdict(bytes), defaultdict(list)
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert len(sequences[r["sequence_id"]]) == 4 * r["offset"] and len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]] += r["ids"]
    for r in sorted(pieces, key=lambda r: (r["text_id"], r["piece"])):
        own = sequences[r["sequence_id"]][4 * r["offset"] :][: 4 * r["length"]]
        assert len(sequences[r["sequence_id"]]) <= 4 * packing.SEQUENCE_TOKENS
        texts[r["text_id"]] += np.frombuffer(own, dtype="<u4").tolist()
    return sorted(texts.values())
