"""How far the wording of sources differs, and the terms that set a source apart.

The terms of a language are those found in at least ``MIN_DOCS`` of its
documents. A source gives each of them a share of its words, in units of
1 / ``SCALE`` and smoothed by one occurrence, so that no share is zero. Two
shares ``p`` and ``q`` of a term diverge by ``(p - q)^2 / q``, rounded down,
and two sources by the sum over all terms. All of it is whole numbers.

The sum over all terms for every two sources is a product of sparse rows. The
index is kept by term: which sources use it, with their shares. Each source's
terms are scattered through that index into one dense row of sums, with a cell
for each peer; only the finished rows leave the task, never a pair of index
entries. The rows cover the terms that both sources use. Everywhere else at
least one of the two has its baseline share, the one of a term it never uses;
those terms are added from the number of a source's terms at each share.

The result has a row for every two sources of a language, and the sums of a
task take ``CELLS`` cells at most: beyond that, sources are accumulated in
blocks, each with the index entries it needs.

Terms are runs of ASCII letters and all characters beyond ASCII, with A-Z
lowered. Null texts have no terms; a null language or source is the empty one.
Sources without any term take part with their baseline. Repeated documents
count as often as they occur; columns other than text, language and source are
left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalrecs.llm.common import stored, utf8
from vitalrecs.sources.tables import read_table
from vitalrecs.storage import broadcast_if_small

MIN_DOCS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
CELLS = 1 << 22
GATHERED = 1 << 20
HELD_TERMS = 1 << 20
# Every byte of a text as it stands in a term; others become blanks.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The lowered terms of a text in UTF-8."""
    return text.translate(TERM_BYTES).split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by source, added up as far as ``HELD_TERMS`` entries allow."""
    found: dict[tuple, tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in found.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(times), pa.string()), "source": pa.array([source] * len(times), pa.string()),
                "term": pa.array(list(times), pa.binary()).cast(pa.string()), "n": pa.array(list(times.values()), pa.int64()),
                "docs": pa.array([docs[t] for t in times], pa.int64()),
            })
        found.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "_utf8")), strict=True):
            terms = terms_of(text.as_py())
            times, docs = found.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            held -= len(times)
            times.update(terms)
            docs.update(set(terms))
            held += len(times)
            if held > HELD_TERMS:
                yield from rows()
                held = 0
    yield from rows()


def term_counts(docs: DataFrame) -> DataFrame:
    """Per language, source and term kept: occurrences in the source (``n``) and in the language (``lang_n``)."""
    counted = docs.select("lang", "source", utf8("text").alias("_utf8")).mapInArrow(
        _count, "lang string, source string, term string, n long, docs long"
    )
    counts = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("_docs"))
    everywhere = Window.partitionBy("lang", "term")
    known = counts.withColumns({"lang_n": F.sum("n").over(everywhere), "_docs": F.sum("_docs").over(everywhere)})
    return known.where(F.col("_docs") >= MIN_DOCS).drop("_docs")


def _share(count: str, words: str, terms: str) -> Column:
    """The smoothed share of a term, computed in decimals that cannot overflow; null without terms."""
    above = f"cast({SCALE} as decimal(10,0)) * cast({count} + 1 as decimal(19,0))"
    return F.expr(f"1 + ({above}) div nullif(cast({words} + {terms} as decimal(20,0)), 0)")


def _gap(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def _gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def sources_of(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Every source: its number in its language, its words, its baseline share and its terms by share."""
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("_n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_terms"), F.sum("_n").alias("lang_words")
    )
    words = counts.groupBy("lang", "source").agg(F.sum("n").alias("words"), F.count(F.lit(1)).alias("own_terms"))
    every = docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(terms, "lang", "left")
    full = every.na.fill(0).select(
        "*", (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("number"),
        F.count(F.lit(1)).over(Window.partitionBy("lang")).alias("peers"),
        _share("0", "words", "n_terms").alias("baseline"),
    )
    by_count = counts.groupBy("lang", "source", "n").agg(F.count(F.lit(1)).alias("_times")).join(
        full.select("lang", "source", "words", "n_terms"), ["lang", "source"]
    )
    shares = by_count.groupBy("lang", "source").agg(
        F.collect_list(F.struct(_share("n", "words", "n_terms").alias("p"), F.col("_times").alias("times"))).alias("shares")
    )
    return full.join(shares, ["lang", "source"], "left")


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the divergence over shared terms, one dense row for each source of the block at hand.

    Each term brings the sources that use it, their shares and baselines. The
    rows of a task are sorted by language and block.
    """
    key, sums = None, {}

    def rows() -> Iterator[pa.RecordBatch]:
        for number, row in sums.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([key[0]]), "a": pa.array([number], pa.int32()), "sums": pa.array([row], pa.list_(pa.int64()))
            })

    def add(entries: pa.ListArray, first: int, last: int, peers: int) -> None:
        ends, flat = entries.offsets.to_numpy(), entries.values
        ends = ends - ends[0]
        flat = flat.slice(entries.offsets[0].as_py(), int(ends[-1]))
        number, share, base = (flat.field(i).to_numpy() for i in range(3))
        term = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        own = np.flatnonzero((number >= first) & (number < last))
        own = own[np.argsort(number[own], kind="stable")]
        for at in np.split(own, np.flatnonzero(np.diff(number[own])) + 1):
            row = sums.setdefault(int(number[at[0]]), np.zeros(peers, dtype=np.int64)) if len(at) else None
            sizes = np.diff(ends)[term[at]]
            for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(sizes) // GATHERED)) + 1):
                me, size = at[part], sizes[part]
                before = np.cumsum(size) - size
                peer = np.repeat(ends[term[me]] - before, size) + np.arange(size.sum())
                p, b = np.repeat(share[me], size), np.repeat(base[me], size)
                q, c = share[peer], base[peer]
                np.add.at(row, number[peer], _gaps(p, q) - _gaps(p, c) - _gaps(b, q) + _gaps(b, c))

    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("lang", "_first", "_last", "_peers")), strict=True))
        start = 0
        while start < len(keys):
            end = start
            while end < len(keys) and keys[end] == keys[start]:
                end += 1
            if keys[start] != key:
                yield from rows()
                key, sums = keys[start], {}
            add(table.column("_users").slice(start, end - start).combine_chunks(), *key[1:])
            start = end
    yield from rows()


def shared_term_sums(shares: DataFrame) -> DataFrame:
    """Per two sources (``a``, ``b`` by number): the divergence over shared terms, less what the baselines would give.

    ``shares`` has a row for each term of each source with its share ``p``.
    """
    users = F.collect_list(F.struct("number", "p", "baseline"))
    index = shares.groupBy("lang", "term").agg(users.alias("_users"), F.first("peers").alias("_peers"))
    size = F.greatest(F.lit(1), F.floor(F.lit(CELLS) / F.col("_peers"))).cast("int")
    block = F.explode(F.array_distinct(F.transform("_users.number", lambda n: F.floor(n / F.col("_size")).cast("int"))))
    dealt = index.withColumn("_size", size).select("lang", "_users", F.col("_peers").cast("int").alias("_peers"), "_size", block.alias("_block"))
    placed = dealt.select("lang", (F.col("_block") * F.col("_size")).alias("_first"), ((F.col("_block") + 1) * F.col("_size")).alias("_last"), "_peers", "_users")
    rows = placed.sortWithinPartitions("lang", "_first").mapInArrow(_scatter, "lang string, a int, sums array<bigint>")
    return rows.select("lang", "a", F.posexplode("sums").alias("b", "_sum")).groupBy("lang", "a", "b").agg(F.sum("_sum").alias("shared"))


def source_divergence(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two tables: the divergence of every two sources of a language, and of each source's terms from the language.

    The first has ``lang, source, item, value`` with the other source as
    ``item``; the second the same with a term that the source uses more than
    the language does.
    """
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], "text")
    counts = stored(term_counts(named), "term-counts")
    sources = stored(sources_of(named, counts), "sources")
    small, _ = broadcast_if_small(sources.select("lang", "source", "number", "peers", "words", "n_terms", "lang_words", "baseline"))
    shares = counts.join(small, ["lang", "source"]).select(
        "lang", "source", "term", "number", "peers", "baseline",
        _share("n", "words", "n_terms").alias("p"), _share("lang_n", "lang_words", "n_terms").alias("q"),
    )

    columns = ("source", "number", "own_terms", "baseline", "shares")
    ours, peers = (sources.select("lang", "n_terms", *[F.col(c).alias(f"{side}_{c}") for c in columns]) for side in "ab")
    peers, _ = broadcast_if_small(peers.drop("n_terms"))
    pairs = ours.join(peers, "lang").where("a_number != b_number").join(
        shared_term_sums(shares).select("lang", F.col("a").alias("a_number"), F.col("b").alias("b_number"), "shared"),
        ["lang", "a_number", "b_number"], "left",
    )
    own = f"aggregate(a_shares, 0L, (s, x) -> s + x.times * {_gap('x.p', 'b_baseline')})"
    other = f"aggregate(b_shares, 0L, (s, x) -> s + x.times * {_gap('a_baseline', 'x.p')})"
    neither = f"(n_terms - a_own_terms - b_own_terms) * {_gap('a_baseline', 'b_baseline')}"
    value = F.expr(f"coalesce(shared, 0) + coalesce({own}, 0) + coalesce({other}, 0) + coalesce({neither}, 0)")
    between = pairs.select("lang", F.col("a_source").alias("source"), F.col("b_source").alias("item"), value.alias("value"))
    apart = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(_gap("p", "q")).alias("value"))
    return between, apart


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tables ranked: all other sources, and the ``TOP_TERMS`` terms that set a source apart most."""
    between, apart = source_divergence(read_table(spark, data_dir, "documents"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [
        part.select("lang", "source", F.lit(name).alias("part"), "item", "value", place.alias("rank"))
        for name, part in (("pair", between), ("term", apart))
    ]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= TOP_TERMS))
