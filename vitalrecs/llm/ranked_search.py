"""Ranked lexical search of a set of queries over all documents.

A document scores a query by the sum over the query's terms of
``weight * (SCALE * tf div (1000 * tf + 20 * m))``: ``tf`` is the term's count
in the document, ``m`` a normaliser that grows with the document's length, and
``weight`` falls with the number of documents that hold the term. Apart from
the logarithm in the weight all of it is whole numbers.

The index is stratified by length: documents of equal ``m`` form a stratum,
and inside it a term's documents are kept by ``tf``. Everything that a term
adds to a score is the same for all documents of one stratum and ``tf``, so it
is computed once for each of them. The highest ``tf`` of each term bounds what
a stratum can score; a query visits strata from the highest bound down and
stops where the bound falls below the last place of its ranking.

Spark deals the documents out by normaliser, a large stratum over several
tasks. Each task ranks its own documents for all queries and gives out the
highest only. Queries are sent to the tasks in blocks of about ``BLOCK_TERMS``
terms; a larger set takes one pass over the documents for each block.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, with
A-Z lowered. Null, empty and termless texts are never found and count in no
statistic; a query without terms finds nothing. Repeated documents rank each
on its own. Documents without an id count in the statistics but cannot be
named, so they are not listed. Queries that share an id are one query. Other
columns are left out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vitalrecs.llm.common import stored, utf8
from vitalrecs.sources.tables import read_table

TOP = 50
SCALE = 1_000_000_000
BLOCK_TERMS = 200_000
# Every byte of a text as it stands in a term; others become blanks.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The lowered terms of a text in UTF-8."""
    return text.translate(TERM_BYTES).split()


def query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms (``terms``, binary) of every query that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms_of(v.as_py()))) for v in batch.column("_utf8")]
            yield batch.drop_columns(["_utf8"]).append_column("_terms", pa.array(found, pa.list_(pa.binary())))

    kind = queries.schema["item_id"].dataType.simpleString()
    listed = queries.select("item_id", utf8("text").alias("_utf8")).mapInArrow(run, f"item_id {kind}, _terms array<binary>")
    return listed.select("item_id", F.explode("_terms").alias("_term")).groupBy("item_id").agg(F.collect_set("_term").alias("terms"))


def postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with terms: its length ``n``, and number and count of each term that ``numbers`` knows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for value in batch.column("_utf8"):
                found = Counter(terms_of(value.as_py()))
                known = found.keys() & numbers.keys()
                sizes.append(found.total())
                terms.append([numbers[t] for t in known])
                counts.append([found[t] for t in known])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["doc_id", "n", "terms", "counts"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("_utf8"))
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>").where("n > 0")


class StratifiedIndex:
    """The documents of one batch, by normaliser, term and count."""

    def __init__(self, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray):
        normalisers, self.stratum_of = np.unique(m, return_inverse=True)
        self.sizes = np.bincount(self.stratum_of, minlength=len(normalisers))
        doc = np.repeat(np.arange(len(m)), sizes)
        order = np.lexsort((counts, self.stratum_of[doc], terms))
        self.docs, terms, counts = doc[order], terms[order], counts[order]
        strata = self.stratum_of[self.docs]
        new_stratum = np.ones(len(order) + 1, dtype=bool)
        new_stratum[1:-1] = (np.diff(terms) != 0) | (np.diff(strata) != 0)
        new = new_stratum.copy()
        new[1:-1] |= np.diff(counts) != 0
        self.starts = np.flatnonzero(new)
        first = self.starts[:-1]
        self.terms, self.strata, tf = terms[first], strata[first], counts[first]
        self.highest = new_stratum[self.starts[1:]]  # counts rise inside a stratum
        self.impacts = weights[self.terms] * (SCALE * tf // (1000 * tf + 20 * normalisers[self.strata]))

    def entries(self, query: np.ndarray) -> np.ndarray:
        """The entries of the query's terms, one for each stratum and count."""
        ends = np.searchsorted(self.terms, query, "left"), np.searchsorted(self.terms, query, "right")
        return np.concatenate([np.arange(a, b) for a, b in zip(*ends, strict=True)])

    def bounds(self, entries: np.ndarray) -> np.ndarray:
        """The score that no document of a stratum exceeds. Sums stay below 2^53, so doubles are exact."""
        top = entries[self.highest[entries]]
        return np.bincount(self.strata[top], self.impacts[top], len(self.sizes)).astype(np.int64)

    def scores(self, entries: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """The scores of all documents in the chosen strata, 0 elsewhere."""
        own = entries[chosen[self.strata[entries]]]
        length = self.starts[own + 1] - self.starts[own]
        at = np.repeat(self.starts[own] - np.cumsum(length) + length, length) + np.arange(length.sum())
        return np.bincount(self.docs[at], np.repeat(self.impacts[own], length), len(self.stratum_of)).astype(np.int64)


class Ranking:
    """The highest scores so far of one query, ties by document id."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document needs to enter."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        first = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[first], ids[first]


def rank_batch(index: StratifiedIndex, ids: np.ndarray, query: np.ndarray, ranking: Ranking) -> int:
    """Enter a batch's documents into a query's ranking; returns the number of strata visited."""
    entries = index.entries(query)
    bounds = index.bounds(entries)
    order = np.argsort(-bounds, kind="stable")
    filled, visited, wanted = np.cumsum(index.sizes[order]), 0, ranking.top
    while visited < len(order) and bounds[order[visited]] >= ranking.least:
        end = max(visited + 1, int(np.searchsorted(filled, wanted)) + 1)
        chosen = np.zeros(len(order), dtype=bool)
        chosen[order[visited:end]] = True
        chosen &= bounds >= ranking.least
        ranking.add(index.scores(entries, chosen), ids)
        visited, wanted = end, wanted * 8
    return min(visited, len(order))


def ranked_search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of every query: ``item_id, rank, doc_id, score``.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` needs ``item_id`` and ``text``.
    """
    asked = stored(query_terms(queries), "query-terms")
    n_terms = asked.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = max(1, -(-n_terms // BLOCK_TERMS))
    lots = [asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block) for block in range(blocks)]
    best = reduce(DataFrame.unionByName, [_ranked_block(docs, lot, top) for lot in lots])
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _ranked_block(docs: DataFrame, asked: DataFrame, top: int) -> DataFrame:
    """The ``top`` documents of every query in each task."""
    queries = asked.collect()
    numbers = {bytes(t): i for i, t in enumerate(sorted({bytes(t) for q in queries for t in q["terms"]}))}
    index = stored(postings(docs, numbers), "postings")
    n_docs, n_words = index.agg(F.count(F.lit(1)), F.sum("n")).first()
    held = index.select(F.explode("terms").alias("_term")).groupBy("_term").count().collect()
    weights = np.zeros(len(numbers), dtype=np.int64)
    for number, n in held:
        weights[number] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
    terms = [np.array(sorted(numbers[bytes(t)] for t in q["terms"])) for q in queries]
    kind = asked.schema["item_id"].dataType
    id_type = to_arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(top) for _ in terms]
        for batch in batches:
            m, ids = batch.column("m").to_numpy(), batch.column("doc_id").to_numpy()
            found, counts = batch.column("terms"), batch.column("counts")
            part = StratifiedIndex(m, np.diff(found.offsets.to_numpy()), found.flatten().to_numpy(), counts.flatten().to_numpy(), weights)
            for query, ranking in zip(terms, rankings, strict=True):
                rank_batch(part, ids, query, ranking)
        for query, ranking in zip(queries, rankings, strict=True):
            n = len(ranking.ids)
            yield pa.RecordBatch.from_pydict({"item_id": pa.array([query["item_id"]] * n, id_type), "doc_id": ranking.ids, "score": ranking.scores})

    # The normaliser is 50 for a document without words and 100 for one of average length.
    m = F.expr(f"100 - 50 + (50 * n * {n_docs}L) div {n_words or 1}L").alias("m")
    named = index.where("doc_id is not null and size(terms) > 0").select("doc_id", m, "terms", "counts")
    dealt = named.repartitionByRange("m", "doc_id").sortWithinPartitions("m")
    return dealt.mapInArrow(run, f"item_id {kind.simpleString()}, doc_id long, score long")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
