"""Demographic cohorts: code bands, cohort tables and membership.

A cohort names an age band (five-field cohorts only), a race group, an
education level and an exact sex. Bands are inclusive code ranges:

* an age band is a range of ``age_bin_27``;
* a race group is a ``race`` code with a range of ``hispanic_code``;
* an education level is a range of ``edu_1989`` when ``edu_flag`` is 0 and a
  range of ``edu_2003`` for any other non-NULL flag.

NULL fails a term. Bands may overlap (``old`` contains ``middle``; 1989 codes
9-12 are in both levels), so a record can belong to several cohorts and
membership is a join, not a single label per record.

Scale design. Membership depends on a record only through which bands of each
dimension contain it. Each record is therefore reduced, inside the scan stage,
to three small bit masks (one bit per band) and its sex. Aggregating reports
first group records by those masks plus the report keys -- a partial
aggregate whose output per task is bounded by the band combinations, not by
the data -- and only the aggregated profiles are joined with the cohort table.
The cohort table is broadcast after its row count is checked and joined on
(sex, race-group bit, education bit); beyond the limit, the join is salted so
that no dominant key lands in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalrecs.functions.text import split_fields, strip_line_ends
from vitalrecs.storage import DEFAULT_BROADCAST_ROWS, broadcast_if_small


@dataclass(frozen=True)
class BandSet:
    """Named code bands; every range is inclusive at both ends."""

    # age band -> (lowest, highest) age_bin_27
    age: dict[str, tuple[int, int]] = field(default_factory=dict)
    # race group -> (race code, lowest hispanic_code, highest hispanic_code)
    race: dict[str, tuple[int, int, int]] = field(default_factory=dict)
    # education level -> ((1989 low, 1989 high), (2003 low, 2003 high))
    education: dict[str, tuple[tuple[int, int], tuple[int, int]]] = field(default_factory=dict)
    # sexes a cohort may name
    sexes: tuple[str, ...] = ("M", "F")


# The standard bands of the cohort files.
STANDARD_BANDS = BandSet(
    age={"young": (1, 13), "middle": (14, 17), "old": (14, 26)},
    race={
        "white": (1, 6, 9),
        "hispanic": (1, 1, 5),
        "black": (2, 6, 9),
        "native american": (3, 6, 9),
        "chinese": (4, 6, 9),
        "japanese": (5, 6, 9),
    },
    education={"higherEdu": ((9, 17), (4, 8)), "noHigherEdu": ((0, 12), (1, 3))},
)

COHORT_COLUMNS = ("file", "cohort_id", "label", "age_band", "race_group", "education", "sex", "valid")


# ---------------------------------------------------------------- predicates

# Band tests yield NULL where a code is NULL; ``where`` drops such rows and
# the masks below count them as outside the band. They stay plain
# comparisons, ANDs and ORs so Spark can push them into the Parquet scan.

def age_band_test(bands: BandSet, name: str) -> Column:
    lo, hi = bands.age[name]
    return F.col("age_bin_27").between(lo, hi)


def race_group_test(bands: BandSet, name: str) -> Column:
    race, lo, hi = bands.race[name]
    return (F.col("race") == race) & F.col("hispanic_code").between(lo, hi)


def education_test(bands: BandSet, name: str) -> Column:
    (lo89, hi89), (lo03, hi03) = bands.education[name]
    flag = F.col("edu_flag")
    by_1989 = (flag == 0) & F.col("edu_1989").between(lo89, hi89)
    by_2003 = (flag != 0) & F.col("edu_2003").between(lo03, hi03)
    return by_1989 | by_2003


def cohort_test(
    bands: BandSet, race_group: str, education: str, sex: str, age_band: str | None = None
) -> Column:
    """Membership of one cohort as a single predicate over record columns."""
    test = race_group_test(bands, race_group) & education_test(bands, education) & (F.col("sex") == sex)
    if age_band is not None:
        test = age_band_test(bands, age_band) & test
    return test


def _mask(tests: list[Column]) -> Column:
    total = F.lit(0)
    for i, test in enumerate(tests):
        total = total + F.when(test, F.lit(1 << i)).otherwise(F.lit(0))
    return total


def band_masks(bands: BandSet = STANDARD_BANDS) -> list[Column]:
    """Per record: bit masks of the age bands, race groups and education levels containing it."""
    return [
        _mask([age_band_test(bands, n) for n in bands.age]).alias("_age_mask"),
        _mask([race_group_test(bands, n) for n in bands.race]).alias("_race_mask"),
        _mask([education_test(bands, n) for n in bands.education]).alias("_edu_mask"),
    ]


def _bit_of(names: dict, column: Column) -> Column:
    pairs = []
    for i, name in enumerate(names):
        pairs += [F.lit(name), F.lit(1 << i)]
    return F.try_element_at(F.create_map(*pairs), column)


# ---------------------------------------------------------------- cohort files

def parse_cohort_lines(
    lines: DataFrame, with_age: bool, file_label: str | None = None, bands: BandSet = STANDARD_BANDS
) -> DataFrame:
    """One row per non-blank cohort line, split and validated.

    Lines lose trailing CR and LF; fields are split on commas, untrimmed.
    ``valid`` holds when the field count matches the file, every band name is
    known and the sex is exactly one of ``bands.sexes``. ``cohort_id`` is the
    line number, so a cohort listed twice stays two cohorts.
    """
    text = strip_line_ends(F.col("line"))
    parts = split_fields(text)
    arity = 5 if with_age else 4
    offset = 1 if with_age else 0
    base = lines.select(F.col("line_no").cast("long").alias("cohort_id"), text.alias("_text"), parts.alias("_p"))
    base = base.where(F.col("_text") != "")
    p = F.col("_p")
    age = F.get(p, 1) if with_age else F.lit(None).cast("string")
    race = F.get(p, 1 + offset)
    edu = F.get(p, 2 + offset)
    sex = F.get(p, 3 + offset)
    valid = (
        (F.size(p) == arity)
        & race.isin(list(bands.race))
        & edu.isin(list(bands.education))
        & sex.isin(list(bands.sexes))
    )
    if with_age:
        valid = valid & age.isin(list(bands.age))
    return base.select(
        F.lit(file_label if file_label else ("five" if with_age else "four")).alias("file"),
        "cohort_id",
        F.get(p, 0).alias("label"),
        age.alias("age_band"),
        race.alias("race_group"),
        edu.alias("education"),
        sex.alias("sex"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.col("_text").alias("line"),
    )


def invalid_cohort_lines(parsed: DataFrame) -> list[tuple[int, str]]:
    """The (line number, text) of every line that is not a usable cohort."""
    rows = parsed.where(~F.col("valid")).select("cohort_id", "line").orderBy("cohort_id").collect()
    return [(r["cohort_id"], r["line"]) for r in rows]


def cohort_table(
    lines: DataFrame, with_age: bool, bands: BandSet = STANDARD_BANDS, strict: bool = False
) -> DataFrame:
    """The usable cohorts of a cohort file, with the bits their bands occupy.

    With ``strict`` an unknown band name or a malformed line raises
    ``ValueError`` before any record is read; otherwise such lines are not
    cohorts.
    """
    parsed = parse_cohort_lines(lines, with_age, bands=bands)
    if strict:
        bad = invalid_cohort_lines(parsed)
        if bad:
            raise ValueError(f"invalid cohort lines: {bad}")
    valid = parsed.where(F.col("valid"))
    return valid.select(
        "cohort_id",
        "label",
        "line",
        F.col("sex").alias("_c_sex"),
        (_bit_of(bands.age, F.col("age_band")) if with_age else F.lit(None).cast("int")).alias("_c_age"),
        _bit_of(bands.race, F.col("race_group")).alias("_c_race"),
        _bit_of(bands.education, F.col("education")).alias("_c_edu"),
    )


# ---------------------------------------------------------------- membership

SALT_BUCKETS = 64


def _age_condition() -> Column:
    return F.col("_c_age").isNull() | ((F.col("_age_mask").bitwiseAND(F.col("_c_age"))) != 0)


def _member_condition() -> Column:
    return (
        (F.col("sex") == F.col("_c_sex"))
        & _age_condition()
        & ((F.col("_race_mask").bitwiseAND(F.col("_c_race"))) != 0)
        & ((F.col("_edu_mask").bitwiseAND(F.col("_c_edu"))) != 0)
    )


def _set_bits(mask: str, width: int) -> Column:
    """The set bits of a mask column as an array (NULL entries for clear bits)."""
    return F.array(*[
        F.when(F.col(mask).bitwiseAND(F.lit(1 << i)) != 0, F.lit(1 << i)) for i in range(width)
    ])


def _by_band_bits(rows: DataFrame, bands: BandSet) -> DataFrame:
    """One row per (race group bit, education level bit) a row carries.

    With disjoint race groups a row has one race bit, and one education bit
    unless its 1989 code lies in both levels, so this rarely adds rows; it
    lets the cohort join hash on (sex, race bit, education bit).
    """
    with_race = rows.withColumn("_race_bit", F.explode(F.array_compact(_set_bits("_race_mask", len(bands.race)))))
    return with_race.withColumn("_edu_bit", F.explode(F.array_compact(_set_bits("_edu_mask", len(bands.education)))))

def join_members(
    profiles: DataFrame,
    cohorts: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bands: BandSet = STANDARD_BANDS,
) -> DataFrame:
    """Pair rows carrying ``sex`` and band masks with every cohort they belong to.

    Rows are expanded to their (race bit, education bit) pairs and joined on
    (sex, race bit, education bit); only the age term is left to the residual
    condition, so a row meets at most the few cohorts that differ by age
    band. The cohort table is broadcast when its checked size allows. A
    larger cohort table is joined by shuffle with a salt added to the keys:
    rows take a salt from a hash of their columns and the cohorts are copied
    once per salt, so a dominant (sex, race group) spreads over
    ``SALT_BUCKETS`` tasks.
    """
    cols = profiles.columns
    expanded = _by_band_bits(profiles, bands)
    keys = (
        (F.col("sex") == F.col("_c_sex"))
        & (F.col("_race_bit") == F.col("_c_race"))
        & (F.col("_edu_bit") == F.col("_c_edu"))
    )
    small, hinted = broadcast_if_small(cohorts, max_broadcast_rows)
    if hinted:
        joined = expanded.join(small, keys & _age_condition(), "inner")
    else:
        salted = expanded.withColumn(
            "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(SALT_BUCKETS))
        )
        copies = cohorts.withColumn("_c_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
        joined = salted.join(
            copies, keys & (F.col("_salt") == F.col("_c_salt")) & _age_condition(), "inner"
        ).drop("_salt", "_c_salt")
    return joined.drop("_race_bit", "_edu_bit")


def _possible_members(records: DataFrame, bands: BandSet, extra: list[Column]) -> DataFrame:
    """Records reduced to sex, band masks and extra columns; rows that can join no cohort are dropped."""
    reduced = records.select(F.col("sex"), *band_masks(bands), *extra)
    return reduced.where(
        F.col("sex").isin(list(bands.sexes)) & (F.col("_race_mask") != 0) & (F.col("_edu_mask") != 0)
    )


def tag_cohorts(
    records: DataFrame,
    cohorts: DataFrame,
    keep: tuple[str, ...] = ("record_id",),
    bands: BandSet = STANDARD_BANDS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """One row per (record row, cohort) membership, keeping the ``keep`` columns.

    A repeated record row gives repeated pairs; a record in no cohort gives no row.
    """
    reduced = _possible_members(records, bands, [F.col(c) for c in keep])
    joined = join_members(reduced, cohorts, max_broadcast_rows, bands)
    return joined.select(*keep, "cohort_id")


def member_profiles(
    records: DataFrame, keys: tuple[str, ...] = (), flags: dict[str, Column] | None = None,
    bands: BandSet = STANDARD_BANDS,
) -> DataFrame:
    """Row counts by (sex, band masks, keys): all that cohort totals need to know of the records.

    The number of profiles is bounded by the band combinations and keys.
    ``records`` may be a stream.
    """
    flags = flags or {}
    extra = [F.col(k) for k in keys] + [F.coalesce(v, F.lit(False)).alias(n) for n, v in flags.items()]
    reduced = _possible_members(records, bands, extra)
    return reduced.groupBy("sex", "_age_mask", "_race_mask", "_edu_mask", *keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(n)).alias(f"_{n}") for n in flags],
    )


def profile_totals(
    profiles: DataFrame, cohorts: DataFrame, keys: tuple[str, ...] = (), flags: tuple[str, ...] = (),
    bands: BandSet = STANDARD_BANDS, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Cohort totals from the profiles of :func:`member_profiles`."""
    joined = join_members(profiles, cohorts, max_broadcast_rows, bands)
    return joined.groupBy("cohort_id", "label", *keys).agg(
        F.sum("_n").alias("n_total"),
        *[F.sum(f"_{n}").alias(n) for n in flags],
    )


def cohort_totals(
    records: DataFrame,
    cohorts: DataFrame,
    keys: tuple[str, ...] = (),
    flags: dict[str, Column] | None = None,
    bands: BandSet = STANDARD_BANDS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Per cohort and report keys: member rows (``n_total``) and member rows meeting each flag.

    Records are first aggregated by (sex, band masks, keys) -- map-side
    partial aggregation bounds what each task shuffles -- and only those
    profiles are joined with the cohorts. Cohorts without members give no row.
    """
    profiles = member_profiles(records, keys, flags, bands)
    return profile_totals(profiles, cohorts, keys, tuple(flags or ()), bands, max_broadcast_rows)


def with_all_cohorts(totals: DataFrame, cohorts: DataFrame, count_columns: tuple[str, ...]) -> DataFrame:
    """Add the cohorts missing from ``totals`` with zero counts.

    Both sides hold at most one row per cohort, so this join is small.
    """
    base = cohorts.select("cohort_id", "label")
    joined = base.join(totals.drop("label"), "cohort_id", "left")
    return joined.select(
        "cohort_id", "label", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in count_columns]
    )


def membership_profiles(
    records: DataFrame, cohorts: DataFrame, bands: BandSet = STANDARD_BANDS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Per distinct set of cohorts a record belongs to: the set (sorted ids) and its row count.

    Records are aggregated by (sex, band masks) first; each aggregated profile
    is joined with the cohorts it matches and its cohort ids are gathered. A
    profile's set is bounded by the number of cohorts, and the number of
    profiles by the band combinations. Records in no cohort form the empty set.
    """
    reduced = records.select(F.col("sex"), *band_masks(bands))
    profiles = reduced.groupBy("sex", "_age_mask", "_race_mask", "_edu_mask").agg(
        F.count(F.lit(1)).alias("_n")
    )
    # The profile side is bounded by the band combinations, so even an
    # unbroadcast cohort table meets only a small outer side here.
    small, _ = broadcast_if_small(cohorts, max_broadcast_rows)
    joined = profiles.join(small, _member_condition(), "left")
    grouped = joined.groupBy("sex", "_age_mask", "_race_mask", "_edu_mask", "_n").agg(
        F.array_sort(F.collect_list("cohort_id")).alias("cohorts")
    )
    return grouped.groupBy("cohorts").agg(F.sum("_n").alias("n"))
