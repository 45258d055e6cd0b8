"""Allow and block rules for page URLs, looked up in Bloom filter cascades.

A rule names a host and the beginning of a path, as in ``example.com/en/``. It
fits the host and its subdomains; of several fitting rules the longest counts.

A URL can only be hit by a few keys: for each combination of host labels and
path length that occurs among the rules, one key cut from the URL. The keys of
all URLs are the universe. A cascade answers whether a key of that universe is
listed, without a join and without error: its first Bloom filter holds the
listed keys, the second the other keys that pass the first, the third the
listed keys that pass the second, and so on until none is left. The number of
the first filter that a key fails tells whether it is listed.

A cascade takes about ``1.5 * log2(universe / listed)`` bits for each listed
key, whatever the number of pages, and is checked against ``MAX_CASCADE_BYTES``
before it goes into the plan; that is room for some ten million rules.

Everything runs as DataFrame expressions. A null URL or one without ``://`` has
an empty host and path, so no rule fits it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrecs.llm.common import stored
from vitalrecs.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
MAX_CASCADE_BYTES = 64 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = [
    ("com/", ALLOW), ("example.com/en/", BLOCK), ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK), ("net/fr/", BLOCK),
]
Filter = tuple[bytes, int, int]  # bits, number of bits, hashes per key


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after the first ``://`` and the path up to a query or fragment."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def candidate_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The keys of a URL, longest first: for each shape the last labels and first path characters."""
    keys = [F.lit(None).cast("string")] + [
        F.when(
            F.length(path) >= length,
            F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)),
        )
        for labels, length in shapes
    ]
    found = F.array_distinct(F.array_compact(F.array(*keys)))
    return F.reverse(F.array_sort(F.transform(found, lambda k: F.struct(F.length(k).alias("n"), k.alias("key")))))


def _positions(key: Column, level: int, bits: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(hashes)]


def _passes(key: Column, level: int, bloom: Filter) -> Column:
    data, bits, hashes = bloom
    tests = []
    for position in _positions(key, level, bits, hashes):
        octet = F.conv(F.hex(F.substr(F.lit(data), (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        tests.append(octet.bitwiseAND(F.element_at(
            F.array(*[F.lit(1 << b) for b in range(8)]), (position % 8 + 1).cast("int"))) > 0)
    return reduce(Column.__and__, tests)


def _bloom(keys: DataFrame, level: int, count: int, error: float) -> Filter:
    """A Bloom filter of ``keys``; only its non-zero bytes come to the driver."""
    bits = max(64, math.ceil(-count * math.log(error) / math.log(2) ** 2))
    hashes = max(1, round(-math.log2(error)))
    position = F.explode(F.array(*_positions(F.col("key"), level, bits, hashes)))
    octets = keys.select(position.alias("p")).groupBy(F.expr("p div 8").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(p % 8 as int))")).alias("octet")
    )
    data = bytearray(bits // 8 + 1)
    for at, octet in octets.toLocalIterator():
        data[at] = octet
    return bytes(data), bits, hashes


def build_cascade(universe: DataFrame) -> list[Filter]:
    """Filters that tell exactly which of the distinct ``key`` values are ``listed``."""
    listed, others = universe.where("listed").select("key"), universe.where("not listed").select("key")
    inside, outside, cascade = listed.count(), others.count(), []
    size = inside * max(1.0, math.log2(max(outside, 1) / max(inside, 1))) * 1.5 / 4
    if size > MAX_CASCADE_BYTES:
        raise ValueError(f"a cascade of {inside} keys would take {size:.0f} bytes")
    error = min(0.5, inside / max(outside, 1) / math.sqrt(2))
    while inside:
        bloom = _bloom(listed, len(cascade), inside, error)
        # Stored, so that later levels need not pass the keys through all filters again.
        passed = stored(others.where(_passes(F.col("key"), len(cascade), bloom)), "passing-keys")
        cascade.append(bloom)
        # The keys that pass by mistake are encoded next, against those encoded now.
        listed, others, inside, error = passed, listed, passed.count(), 0.5
    return cascade


def is_listed(key: Column, cascade: list[Filter]) -> Column:
    """Exact membership of a key of the universe."""
    answer = F.lit(len(cascade) % 2 == 1)
    for level in range(len(cascade) - 1, -1, -1):
        answer = F.when(_passes(key, level, cascade[level]), answer).otherwise(level % 2 == 1)
    return answer


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, id_column: str = "page_id", url: str = "url"
) -> DataFrame:
    """Host, path, fitting rule and verdict of every page.

    ``rules`` has the columns ``rule`` and ``verdict``. Pages that no rule fits
    get the ``default`` verdict and a null rule. A rule listed as both allowed
    and blocked blocks. Without any rules, no page has one.
    """
    found = rules.select(
        F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
        (F.length("rule") - F.length(F.substring_index("rule", "/", 1))).alias("length"),
    ).distinct()
    shapes = sorted((row.labels, row.length) for row in found.toLocalIterator())
    host, path = host_and_path(F.col(url))
    parsed = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    keyed = parsed.withColumn("_keys", candidate_keys(F.col("host"), F.col("path"), shapes))
    corpus = keyed.select(F.explode("_keys.key").alias("key")).distinct().select("key", F.lit(None).alias("verdict"))
    # One aggregate marks the corpus's keys that are listed.
    universe = stored(
        corpus.unionByName(rules.select(F.col("rule").alias("key"), "verdict"))
        .groupBy("key").agg(F.max("verdict").alias("verdict")), "url-keys",
    )
    verdicts = [row.verdict for row in rules.select("verdict").distinct().toLocalIterator()]
    cascades = {
        verdict: build_cascade(universe.select("key", F.coalesce(F.col("verdict") == verdict, F.lit(False)).alias("listed")))
        for verdict in sorted(verdicts)
    }

    def verdict_of(key: Column) -> Column:
        return F.coalesce(*[F.when(is_listed(key, cascade), F.lit(v)) for v, cascade in cascades.items()], F.lit(None).cast("string"))

    judged = F.transform("_keys", lambda k: F.struct(k["key"].alias("rule"), verdict_of(k["key"]).alias("verdict")))
    fitting = keyed.withColumn("_hit", F.get(F.filter(judged, lambda k: k["verdict"].isNotNull()), F.lit(0)))
    return fitting.select(
        "page_id", "host", "path", F.col("_hit.rule").alias("rule"),
        F.coalesce(F.col("_hit.verdict"), F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored page judged by ``RULES``."""
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
