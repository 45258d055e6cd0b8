"""Reference SQL for the reports, written independently of the Spark plans.

Each constant states in plain SQL what one report returns, over views named
like the stored tables (``death_records``, ``college_lines``,
``kaggle_lines``, ``kaggle_headers``, ``nber_lines``, ``cohorts_five``,
``cohorts_four``). The text targets DuckDB, so it works as a second engine
against which the tests compare each Spark report. Shared fragments are
composed into complete statements below.
"""

from __future__ import annotations

# ------------------------------------------------------------------ fragments

_RECORD_COLUMNS = (
    "edu_1989, edu_2003, edu_flag, month_of_death, sex, age, age_bin_52, age_bin_27, "
    "marital_status, day_of_week, data_year, manner, cause_code, cause_bin_352, "
    "cause_bin_113, cause_bin_39, race, hispanic_code"
)

# Code bands of the cohort files: age bands on age_bin_27, race groups as a
# race code with a hispanic_code range, education levels as a 1989 and a 2003
# code range.
_BANDS = """
age_bands(age_band, age_lo, age_hi) AS (
  VALUES ('young', 1, 13), ('middle', 14, 17), ('old', 14, 26)),
race_groups(race_group, g_race, h_lo, h_hi) AS (
  VALUES ('white', 1, 6, 9), ('hispanic', 1, 1, 5), ('black', 2, 6, 9),
         ('native american', 3, 6, 9), ('chinese', 4, 6, 9), ('japanese', 5, 6, 9)),
edu_levels(education, lo89, hi89, lo03, hi03) AS (
  VALUES ('higherEdu', 9, 17, 4, 8), ('noHigherEdu', 0, 12, 1, 3))"""


def _cohorts(table: str, with_age: bool) -> str:
    if with_age:
        fields = "p[1] AS label, p[2] AS age_band, p[3] AS race_group, p[4] AS education, p[5] AS sex"
        arity = 5
    else:
        fields = "p[1] AS label, NULL AS age_band, p[2] AS race_group, p[3] AS education, p[4] AS sex"
        arity = 4
    age_join = "JOIN age_bands a USING (age_band)" if with_age else (
        "LEFT JOIN age_bands a ON FALSE")
    return f"""{_BANDS},
cohort_text AS (
  SELECT CAST(line_no AS BIGINT) AS cohort_id, regexp_replace(line, '[\\r\\n]+$', '') AS t
  FROM {table}),
cohort_fields AS (
  SELECT cohort_id, t AS line, len(string_split(t, ',')) AS nf, {fields}
  FROM (SELECT *, string_split(t, ',') AS p FROM cohort_text WHERE t <> '')),
cohorts AS (
  SELECT c.cohort_id, c.label, c.line, c.sex, a.age_lo, a.age_hi, g.g_race, g.h_lo, g.h_hi,
         e.lo89, e.hi89, e.lo03, e.hi03
  FROM cohort_fields c
  {age_join}
  JOIN race_groups g USING (race_group)
  JOIN edu_levels e USING (education)
  WHERE c.nf = {arity} AND c.sex IN ('M', 'F'))"""


def _members(records: str, with_age: bool) -> str:
    age = "AND r.age_bin_27 BETWEEN c.age_lo AND c.age_hi" if with_age else ""
    return f"""members AS (
  SELECT c.cohort_id, c.label, r.*
  FROM {records} r JOIN cohorts c
    ON r.sex = c.sex {age}
   AND r.race = c.g_race AND r.hispanic_code BETWEEN c.h_lo AND c.h_hi
   AND ((r.edu_flag = 0 AND r.edu_1989 BETWEEN c.lo89 AND c.hi89)
        OR (r.edu_flag <> 0 AND r.edu_2003 BETWEEN c.lo03 AND c.hi03)))"""


def _int(expr: str) -> str:
    return f"TRY_CAST(CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN {expr} END AS INTEGER)"


def _split(table: str) -> str:
    """Lines without one trailing CR, split on every comma (1-based list ``p``)."""
    return f"""(SELECT *, string_split(t, ',') AS p FROM (
  SELECT file_name, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM {table}))"""


_COLLEGE = {
    "data_year": 0, "edu_1989": 1, "edu_2003": 2, "edu_flag": 3, "month_of_death": 4, "sex": 5,
    "age": 6, "age_bin_52": 7, "age_bin_27": 8, "marital_status": 9, "day_of_week": 10,
    "manner": 11, "cause_code": 12, "cause_bin_352": 13, "cause_bin_113": 14, "cause_bin_39": 15,
    "race": 16, "hispanic_code": 17,
}
_KAGGLE = {
    "edu_1989": 2, "edu_2003": 3, "edu_flag": 4, "month_of_death": 5, "sex": 6, "age": 8,
    "age_bin_52": 10, "age_bin_27": 11, "marital_status": 15, "day_of_week": 16, "data_year": 17,
    "manner": 19, "cause_code": 24, "cause_bin_352": 25, "cause_bin_113": 26, "cause_bin_39": 28,
    "race": 31, "hispanic_code": 37,
}
_NBER = {
    "edu_1989": 1, "edu_2003": 2, "edu_flag": 3, "month_of_death": 4, "sex": 5, "age": 6,
    "age_bin_52": 8, "age_bin_27": 9, "marital_status": 13, "day_of_week": 14, "data_year": 15,
    "manner": 17, "cause_code": 22, "cause_bin_352": 23, "cause_bin_113": 24, "cause_bin_39": 26,
    "race": 109, "hispanic_code": 115,
}
_STRINGS = ("sex", "marital_status", "manner", "cause_code")
_ORDER = [c.strip() for c in _RECORD_COLUMNS.split(",")]


def _typed(positions: dict[str, int]) -> str:
    cols = []
    for name in _ORDER:
        ref = f"p[{positions[name] + 1}]"
        cols.append(f"{ref} AS {name}" if name in _STRINGS else f"{_int(ref)} AS {name}")
    return ", ".join(cols)


def _reason(positions: dict[str, int], min_fields: int) -> str:
    checks = " AND ".join(
        f"{_int(f'p[{positions[n] + 1}]')} IS NOT NULL" for n in _ORDER if n not in _STRINGS
    )
    return (f"CASE WHEN t = '' THEN 'blank' WHEN len(p) < {min_fields} THEN 'short' "
            f"WHEN NOT ({checks}) THEN 'bad_int' END")


def _lenient(table: str, positions: dict[str, int]) -> str:
    return f"SELECT file_name, line_no, {_typed(positions)} FROM {_split(table)} WHERE t <> ''"


def _accepted(table: str, positions: dict[str, int], min_fields: int) -> str:
    return (f"SELECT file_name, line_no, {_typed(positions)} FROM {_split(table)} "
            f"WHERE ({_reason(positions, min_fields)}) IS NULL")


def _rank(order: str, within: str = "") -> str:
    part = f"PARTITION BY {within} " if within else ""
    return f"CAST(row_number() OVER ({part}ORDER BY {order}) AS INTEGER)"


def _six(expr: str) -> str:
    return f"CAST(CAST(round(CAST({expr} AS DECIMAL(38, 18)), 6) AS DECIMAL(38, 6)) AS VARCHAR)"


# ------------------------------------------------------------------ record reports

COUNT_BY_KEY_SQL = "SELECT marital_status, count(*) AS n FROM death_records GROUP BY marital_status"

COUNT_WHERE_SQL = "SELECT count(*) FILTER (WHERE manner = '2') AS n FROM death_records"

JOIN_COUNTS_SQL = """
WITH sub AS (SELECT marital_status, count(*) AS n_match FROM death_records
             WHERE contains(manner, '2') GROUP BY marital_status),
     tot AS (SELECT marital_status, count(*) AS n_total FROM death_records GROUP BY marital_status)
SELECT sub.marital_status, n_match, n_total
FROM sub JOIN tot ON sub.marital_status IS NOT DISTINCT FROM tot.marital_status"""

MANNER_RATE_BY_CATEGORY_SQL = """
SELECT marital_status, n_match, n_total, n_match::DOUBLE / n_total AS fraction FROM (
  SELECT marital_status, count(*) FILTER (WHERE contains(manner, '2')) AS n_match, count(*) AS n_total
  FROM death_records GROUP BY marital_status) WHERE n_match > 0"""

MANNER_RATE_BY_CATEGORY_PER_YEAR_SQL = """
SELECT marital_status, data_year, n_match, n_total, n_match::DOUBLE / n_total AS fraction FROM (
  SELECT marital_status, data_year, count(*) FILTER (WHERE contains(manner, '2')) AS n_match, count(*) AS n_total
  FROM death_records GROUP BY marital_status, data_year) WHERE n_match > 0"""

SUICIDE_RATE_BY_SEX_SQL = """
SELECT sex, edu_2003, n_match, n_total, n_match::DOUBLE / n_total AS fraction FROM (
  SELECT b.sex, r.edu_2003, count(*) FILTER (WHERE contains(r.manner, '2')) AS n_match, count(*) AS n_total
  FROM death_records r JOIN (VALUES ('M'), ('F')) b(sex) ON contains(r.sex, b.sex)
  GROUP BY b.sex, r.edu_2003) WHERE n_match > 0"""

ATTRIBUTE_SHARE_BY_BIN_SQL = """
SELECT age_bin_27, n_match, n_total, n_match::DOUBLE / n_total AS fraction FROM (
  SELECT age_bin_27, count(*) FILTER (WHERE contains(marital_status, 'D')) AS n_match, count(*) AS n_total
  FROM death_records WHERE contains(sex, 'M') AND contains(manner, '2')
  GROUP BY age_bin_27) WHERE n_match > 0"""

TWO_ATTRIBUTE_COUNT_BY_BIN_SQL = """
SELECT age_bin_27, count(*) AS n FROM death_records
WHERE contains(sex, 'M') AND contains(marital_status, 'D') AND contains(CAST(race AS VARCHAR), '1')
  AND contains(manner, '2')
GROUP BY age_bin_27"""

SHARE_OF_TOTAL_SQL = """
SELECT data_year, cause_bin_39, n, n::DOUBLE / sum(n) OVER (PARTITION BY data_year) AS fraction FROM (
  SELECT data_year, cause_bin_39, count(*) AS n FROM death_records GROUP BY data_year, cause_bin_39)"""

MANNER_RATE_ALL_CATEGORIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS category, value, n_match, n_total, n_match::DOUBLE / n_total AS fraction FROM (
  SELECT CAST({c} AS VARCHAR) AS value, count(*) FILTER (WHERE contains(manner, '2')) AS n_match,
         count(*) AS n_total FROM death_records GROUP BY 1) WHERE n_match > 0"""
    for c in ("sex", "marital_status", "race", "edu_2003", "age_bin_27", "data_year")
)

CAUSE_RANKING_SQL = f"""
SELECT cause_bin, n, n::DOUBLE / sum(n) OVER () AS fraction,
       {_rank('n DESC, cause_bin ASC NULLS LAST')} AS pos
FROM (SELECT cause_bin_113 AS cause_bin, count(*) AS n FROM death_records WHERE sex = 'M' GROUP BY 1)"""

CAUSE_RANKING_ALL_GRANULARITIES_SQL = f"""
SELECT granularity, cause_bin, n, n::DOUBLE / sum(n) OVER (PARTITION BY granularity) AS fraction,
       {_rank('n DESC, cause_bin ASC NULLS LAST', 'granularity')} AS pos
FROM (
  SELECT 39 AS granularity, cause_bin_39 AS cause_bin, count(*) AS n FROM death_records WHERE sex = 'M' GROUP BY 2
  UNION ALL
  SELECT 113, cause_bin_113, count(*) FROM death_records WHERE sex = 'M' GROUP BY 2
  UNION ALL
  SELECT 352, cause_bin_352, count(*) FROM death_records WHERE sex = 'M' GROUP BY 2)"""

CAUSE_RANKING_PER_YEAR_SQL = f"""
SELECT data_year, cause_bin, n, n::DOUBLE / sum(n) OVER (PARTITION BY data_year) AS fraction,
       {_rank('n DESC, cause_bin ASC NULLS LAST', 'data_year')} AS pos
FROM (SELECT data_year, cause_bin_113 AS cause_bin, count(*) AS n FROM death_records
      WHERE sex = 'M' AND data_year BETWEEN 2005 AND 2012 GROUP BY 1, 2)"""

COUNT_BY_MONTH_SQL = f"""
SELECT month_of_death, n, {_rank('month_of_death ASC NULLS LAST')} AS pos
FROM (SELECT month_of_death, count(*) AS n FROM death_records WHERE manner = '3' GROUP BY 1)"""

COUNT_BY_WEEKDAY_SQL = f"""
SELECT day_of_week, n, {_rank('day_of_week ASC NULLS LAST')} AS pos
FROM (SELECT day_of_week, count(*) AS n FROM death_records WHERE manner = '3' GROUP BY 1)"""

CALENDAR_COUNTS_BY_MANNER_SQL = """
SELECT manner, 'month' AS report, month_of_death AS key, count(*) AS n FROM death_records GROUP BY 1, 3
UNION ALL
SELECT manner, 'weekday', day_of_week, count(*) FROM death_records GROUP BY 1, 3"""

SORT_BY_COUNT_SQL = f"""
SELECT cause_code, n, {_rank('n DESC, cause_code ASC NULLS LAST')} AS pos
FROM (SELECT cause_code, count(*) AS n FROM death_records GROUP BY 1)"""

SORT_BY_KEY_SQL = f"""
SELECT age_bin_27, n, {_rank('age_bin_27 ASC NULLS LAST')} AS pos
FROM (SELECT age_bin_27, count(*) AS n FROM death_records GROUP BY 1)"""

DEDUPE_RECORDS_SQL = "SELECT DISTINCT * FROM death_records"

LATE_RECORD_AUDIT_SQL = """
SELECT data_year, count(*) AS n_rows, count(*) FILTER (WHERE year(loaded_at) - data_year > 1) AS n_late,
       (count(*) FILTER (WHERE year(loaded_at) - data_year > 1))::DOUBLE / count(*) AS late_share,
       CAST(max(year(loaded_at) - data_year) AS INTEGER) AS max_delay_years
FROM death_records GROUP BY data_year"""

RECORD_COPY_HISTOGRAM_SQL = """
SELECT CAST(copies AS INTEGER) AS n_copies, count(*) AS n_records
FROM (SELECT record_id, count(*) AS copies FROM death_records GROUP BY record_id) GROUP BY 1"""

FILTER_CONTAINS_SQL = "SELECT * FROM death_records WHERE contains(sex, 'M') AND contains(manner, '2')"

FILTER_EQUALS_SQL = "SELECT * FROM death_records WHERE sex = 'M' AND manner = '3'"

FILTER_YEAR_SQL = "SELECT * FROM death_records WHERE data_year = 2009"

FILTER_AGE_BAND_SQL = "SELECT * FROM death_records WHERE age_bin_27 BETWEEN 14 AND 26"

FILTER_RACE_GROUP_SQL = "SELECT * FROM death_records WHERE race = 1 AND hispanic_code BETWEEN 1 AND 5"

FILTER_EDUCATION_SQL = """
SELECT * FROM death_records
WHERE (edu_flag = 0 AND edu_1989 BETWEEN 9 AND 17) OR (edu_flag <> 0 AND edu_2003 BETWEEN 4 AND 8)"""

FILTER_COHORT_WITH_AGE_SQL = """
SELECT * FROM death_records
WHERE age_bin_27 BETWEEN 14 AND 26 AND race = 1 AND hispanic_code BETWEEN 6 AND 9 AND sex = 'M'
  AND ((edu_flag = 0 AND edu_1989 BETWEEN 0 AND 12) OR (edu_flag <> 0 AND edu_2003 BETWEEN 1 AND 3))"""

FILTER_COHORT_SQL = """
SELECT * FROM death_records
WHERE race = 1 AND hispanic_code BETWEEN 6 AND 9 AND sex = 'F'
  AND ((edu_flag = 0 AND edu_1989 BETWEEN 9 AND 17) OR (edu_flag <> 0 AND edu_2003 BETWEEN 4 AND 8))"""

SELECT_CAUSE_BIN_SQL = "SELECT record_id, cause_bin_113 AS cause_bin FROM death_records"

EXPORT_RECORDS_CSV_SQL = "SELECT concat_ws(',', " + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), '')" for c in _ORDER
) + ") AS line FROM death_records"

LOAD_EXPORT_LAYOUT_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, '') AS {c}" if c in _STRINGS else c for c in _ORDER
) + " FROM death_records"

# ------------------------------------------------------------------ cohort reports

TAG_COHORTS_SQL = f"""
WITH {_cohorts('cohorts_five', True)},
{_members('death_records', True)}
SELECT record_id, cohort_id FROM members"""

TAG_COHORTS_NO_AGE_SQL = f"""
WITH {_cohorts('cohorts_four', False)},
{_members('death_records', False)}
SELECT record_id, cohort_id FROM members"""

COHORT_PROBABILITY_SQL = f"""
WITH {_cohorts('cohorts_five', True)},
{_members('death_records', True)},
agg AS (SELECT cohort_id, count(*) FILTER (WHERE contains(manner, '3')) AS n_match, count(*) AS n_total
        FROM members GROUP BY cohort_id)
SELECT c.cohort_id, c.label, coalesce(a.n_match, 0) AS n_match, coalesce(a.n_total, 0) AS n_total,
       a.n_match::DOUBLE / nullif(a.n_total, 0) AS fraction
FROM cohorts c LEFT JOIN agg a USING (cohort_id)"""

COHORT_PROBABILITY_BY_YEAR_SQL = f"""
WITH {_cohorts('cohorts_four', False)},
{_members('(SELECT * FROM death_records WHERE data_year = 2009)', False)},
agg AS (SELECT cohort_id, count(*) FILTER (WHERE manner = '1') AS n_match, count(*) AS n_total
        FROM members GROUP BY cohort_id)
SELECT c.cohort_id, c.label, coalesce(a.n_match, 0) AS n_match, coalesce(a.n_total, 0) AS n_total,
       a.n_match::DOUBLE / nullif(a.n_total, 0) AS fraction
FROM cohorts c LEFT JOIN agg a USING (cohort_id)"""

COHORT_PROBABILITY_ALL_YEARS_SQL = f"""
WITH {_cohorts('cohorts_four', False)},
{_members('death_records', False)},
years AS (SELECT DISTINCT data_year FROM death_records),
agg AS (SELECT cohort_id, data_year, count(*) FILTER (WHERE manner = '1') AS n_match, count(*) AS n_total
        FROM members GROUP BY cohort_id, data_year)
SELECT c.cohort_id, c.label, y.data_year, coalesce(a.n_match, 0) AS n_match, coalesce(a.n_total, 0) AS n_total,
       a.n_match::DOUBLE / nullif(a.n_total, 0) AS fraction
FROM cohorts c CROSS JOIN years y LEFT JOIN agg a ON a.cohort_id = c.cohort_id AND a.data_year = y.data_year"""

COHORT_MANNER_MATRIX_SQL = f"""
WITH {_cohorts('cohorts_five', True)},
{_members('death_records', True)}
SELECT cohort_id, label, manner, n_match, n_total, n_match::DOUBLE / n_total AS fraction FROM (
  SELECT cohort_id, label, manner, count(*) AS n_match,
         sum(count(*)) OVER (PARTITION BY cohort_id) AS n_total
  FROM members GROUP BY cohort_id, label, manner)"""

COHORT_MANNER_MATRIX_PER_YEAR_SQL = f"""
WITH {_cohorts('cohorts_five', True)},
{_members('death_records', True)}
SELECT cohort_id, label, data_year, manner, n_match, n_total, n_match::DOUBLE / n_total AS fraction FROM (
  SELECT cohort_id, label, data_year, manner, count(*) AS n_match,
         sum(count(*)) OVER (PARTITION BY cohort_id, data_year) AS n_total
  FROM members GROUP BY cohort_id, label, data_year, manner)"""

CAUSE_RANKING_BY_COHORT_SQL = f"""
WITH {_cohorts('cohorts_four', False)},
{_members('death_records', False)}
SELECT cohort_id, label, cause_bin, n, n::DOUBLE / sum(n) OVER (PARTITION BY cohort_id) AS fraction,
       {_rank('n DESC, cause_bin ASC NULLS LAST', 'cohort_id')} AS pos
FROM (SELECT cohort_id, label, cause_bin_39 AS cause_bin, count(*) AS n FROM members GROUP BY 1, 2, 3)"""

CAUSE_RANKING_BY_COHORT_PER_YEAR_SQL = f"""
WITH {_cohorts('cohorts_four', False)},
{_members('death_records', False)}
SELECT cohort_id, label, data_year, cause_bin, n,
       n::DOUBLE / sum(n) OVER (PARTITION BY cohort_id, data_year) AS fraction,
       {_rank('n DESC, cause_bin ASC NULLS LAST', 'cohort_id, data_year')} AS pos
FROM (SELECT cohort_id, label, data_year, cause_bin_39 AS cause_bin, count(*) AS n
      FROM members GROUP BY 1, 2, 3, 4)"""

COHORT_OVERLAP_MATRIX_SQL = f"""
WITH {_cohorts('cohorts_five', True)},
numbered AS (SELECT row_number() OVER () AS rid, * FROM death_records),
{_members('numbered', True)}
SELECT a.cohort_id AS cohort_a, b.cohort_id AS cohort_b, count(*) AS n_both
FROM members a JOIN members b ON a.rid = b.rid AND a.cohort_id < b.cohort_id
GROUP BY 1, 2"""

COHORT_MATCH_MULTIPLICITY_SQL = f"""
WITH {_cohorts('cohorts_five', True)},
numbered AS (SELECT row_number() OVER () AS rid, * FROM death_records),
{_members('numbered', True)},
per_row AS (SELECT n.rid, count(m.cohort_id) AS m FROM numbered n LEFT JOIN members m USING (rid) GROUP BY n.rid)
SELECT CAST(m AS INTEGER) AS n_cohorts, count(*) AS n FROM per_row GROUP BY 1"""

PARSE_COHORT_FILE_SQL = f"""
WITH {_BANDS},
lines AS (
  SELECT 'five' AS file, CAST(line_no AS BIGINT) AS cohort_id, regexp_replace(line, '[\\r\\n]+$', '') AS t, 5 AS arity
  FROM cohorts_five
  UNION ALL
  SELECT 'four', CAST(line_no AS BIGINT), regexp_replace(line, '[\\r\\n]+$', ''), 4 FROM cohorts_four),
fields AS (
  SELECT file, cohort_id, arity, len(p) AS nf, p[1] AS label,
         CASE WHEN arity = 5 THEN p[2] END AS age_band,
         CASE WHEN arity = 5 THEN p[3] ELSE p[2] END AS race_group,
         CASE WHEN arity = 5 THEN p[4] ELSE p[3] END AS education,
         CASE WHEN arity = 5 THEN p[5] ELSE p[4] END AS sex
  FROM (SELECT *, string_split(t, ',') AS p FROM lines WHERE t <> ''))
SELECT file, cohort_id, label, age_band, race_group, education, sex,
       coalesce(nf = arity
         AND (arity = 4 OR age_band IN (SELECT age_band FROM age_bands))
         AND race_group IN (SELECT race_group FROM race_groups)
         AND education IN (SELECT education FROM edu_levels)
         AND sex IN ('M', 'F'), FALSE) AS valid
FROM fields"""

# ------------------------------------------------------------------ raw line files

LOAD_COLLEGE_LAYOUT_SQL = _lenient("college_lines", _COLLEGE)
LOAD_KAGGLE_LAYOUT_SQL = _lenient("kaggle_lines", _KAGGLE)
LOAD_NBER_LAYOUT_SQL = _lenient("nber_lines", _NBER)

LOAD_ALL_LAYOUTS_SQL = (
    f"SELECT 'college' AS layout, * FROM ({LOAD_COLLEGE_LAYOUT_SQL})\nUNION ALL\n"
    f"SELECT 'kaggle', * FROM ({LOAD_KAGGLE_LAYOUT_SQL})\nUNION ALL\n"
    f"SELECT 'nber', * FROM ({LOAD_NBER_LAYOUT_SQL})"
)

QUARANTINE_MALFORMED_LINES_SQL = f"""
SELECT file_name, line_no, reason FROM (
  SELECT file_name, line_no, {_reason(_COLLEGE, 18)} AS reason FROM {_split('college_lines')})
WHERE reason IS NOT NULL"""

RECORDS_LOAD_AUDIT_SQL = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_loaded,
       count(*) FILTER (WHERE reason = 'blank') AS n_blank, count(*) FILTER (WHERE reason = 'short') AS n_short,
       count(*) FILTER (WHERE reason = 'bad_int') AS n_bad_int
FROM (SELECT file_name, {_reason(_COLLEGE, 18)} AS reason FROM {_split('college_lines')})
GROUP BY file_name"""

INGEST_COLLEGE_FILES_SQL = _accepted("college_lines", _COLLEGE, 18)
INGEST_KAGGLE_FILES_SQL = _accepted("kaggle_lines", _KAGGLE, 38)
INGEST_NBER_FILES_SQL = _accepted("nber_lines", _NBER, 116)
INCREMENTAL_FILE_INGEST_SQL = INGEST_COLLEGE_FILES_SQL

CONVERT_NBER_TO_EXPORT_CSV_SQL = "SELECT file_name, line_no, concat_ws(',', " + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), '')" for c in _ORDER
) + f") AS line FROM ({INGEST_NBER_FILES_SQL})"

_HEADER_NAMES = """
header_names AS (
  SELECT file_name, CAST(pos - 1 AS INTEGER) AS position, regexp_replace(names[pos], '[\\r\\n]+$', '') AS name
  FROM (SELECT file_name, string_split(header, ',') AS names FROM kaggle_headers),
       LATERAL (SELECT unnest(range(1, len(names) + 1)) AS pos)),
clean_headers AS (
  SELECT * FROM header_names WHERE file_name NOT IN (
    SELECT file_name FROM header_names GROUP BY file_name, name HAVING count(*) > 1))"""

PARSE_HEADER_FILE_SQL = f"WITH {_HEADER_NAMES}\nSELECT file_name, position, name FROM clean_headers"


def _named_fields(names: list[str]) -> str:
    picks = ", ".join(
        f"max(CASE WHEN h.name = '{n}' THEN h.position END) AS pos_{n}" for n in names
    )
    values = ", ".join(f"l.p[h.pos_{n} + 1] AS \"{n}\"" for n in names)
    return f"""WITH {_HEADER_NAMES},
positions AS (SELECT file_name, {picks} FROM clean_headers h GROUP BY file_name),
named AS (
  SELECT l.file_name, l.line_no, {values}
  FROM {_split('kaggle_lines')} l LEFT JOIN positions h USING (file_name))"""


_KAGGLE_NAMES = [
    "Id", "ResidentStatus", "Education1989Revision", "Education2003Revision", "EducationReportingFlag",
    "MonthOfDeath", "Sex", "AgeType", "Age", "AgeSubstitutionFlag", "AgeRecode52", "AgeRecode27",
    "AgeRecode12", "InfantAgeRecode22", "PlaceOfDeathAndDecedentsStatus", "MaritalStatus",
    "DayOfWeekOfDeath", "CurrentDataYear", "InjuryAtWork", "MannerOfDeath", "MethodOfDisposition",
    "Autopsy", "ActivityCode", "PlaceOfInjury", "Icd10Code", "CauseRecode358", "CauseRecode113",
    "InfantCauseRecode130", "CauseRecode39", "NumberOfEntityAxisConditions",
    "NumberOfRecordAxisConditions", "Race", "BridgedRaceFlag", "RaceImputationFlag", "RaceRecode3",
    "RaceRecode5", "HispanicOrigin", "HispanicOriginRaceRecode",
]

SCAN_SIDECAR_HEADER_SQL = _named_fields(_KAGGLE_NAMES) + "\nSELECT * FROM named"

SUICIDE_BY_SEX_EDUCATION_REPORT_SQL = _named_fields(["Sex", "MannerOfDeath", "Education2003Revision"]) + """
SELECT sex, edu_2003, n_match, n_total, n_match::DOUBLE / n_total AS fraction FROM (
  SELECT b.sex, r."Education2003Revision" AS edu_2003,
         count(*) FILTER (WHERE contains(r."MannerOfDeath", '2')) AS n_match, count(*) AS n_total
  FROM named r JOIN (VALUES ('M'), ('F')) b(sex) ON contains(r."Sex", b.sex)
  WHERE r."Sex" IS NOT NULL AND r."MannerOfDeath" IS NOT NULL AND r."Education2003Revision" IS NOT NULL
  GROUP BY 1, 2) WHERE n_match > 0"""

DIVORCED_MALE_SUICIDE_AGE_REPORT_SQL = _named_fields(["Sex", "MannerOfDeath", "MaritalStatus", "AgeRecode27"]) + """
SELECT age_bin_27, n_match, n_total, n_match::DOUBLE / n_total AS fraction FROM (
  SELECT "AgeRecode27" AS age_bin_27, count(*) FILTER (WHERE contains("MaritalStatus", 'D')) AS n_match,
         count(*) AS n_total
  FROM named
  WHERE "MaritalStatus" IS NOT NULL AND "AgeRecode27" IS NOT NULL
    AND contains("Sex", 'M') AND contains("MannerOfDeath", '2')
  GROUP BY 1) WHERE n_match > 0"""

_KAGGLE_RECORDS = """,
kaggle_records AS (
  SELECT "Sex" AS sex, "MannerOfDeath" AS manner, """ + ", ".join(
    f"{_int(chr(34) + src + chr(34))} AS {dst}" for src, dst in [
        ("AgeRecode27", "age_bin_27"), ("Race", "race"), ("HispanicOriginRaceRecode", "hispanic_code"),
        ("EducationReportingFlag", "edu_flag"), ("Education1989Revision", "edu_1989"),
        ("Education2003Revision", "edu_2003"),
    ]) + " FROM named)"

COHORT_PROBABILITY_REPORT_SQL = _named_fields(
    ["Sex", "MannerOfDeath", "AgeRecode27", "Race", "HispanicOriginRaceRecode", "EducationReportingFlag",
     "Education1989Revision", "Education2003Revision"]
) + _KAGGLE_RECORDS + f""",
{_cohorts('cohorts_five', True)},
{_members('kaggle_records', True)},
agg AS (SELECT cohort_id, count(*) FILTER (WHERE contains(manner, '3')) AS n_match, count(*) AS n_total
        FROM members GROUP BY cohort_id)
SELECT c.cohort_id, c.label, coalesce(a.n_match, 0) AS n_match, coalesce(a.n_total, 0) AS n_total,
       a.n_match::DOUBLE / nullif(a.n_total, 0) AS fraction
FROM cohorts c LEFT JOIN agg a USING (cohort_id)"""

CALENDAR_COUNTS_REPORT_SQL = f"""
WITH counted AS (
  SELECT {_int('p[5]')} AS month, {_int('p[11]')} AS weekday
  FROM {_split('college_lines')} WHERE len(p) >= 12 AND p[12] = '3'),
rows AS (
  SELECT 'month' AS report, month AS key, count(*) AS n FROM counted WHERE month IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'weekday', weekday, count(*) FROM counted WHERE weekday IS NOT NULL GROUP BY 2)
SELECT report, key, n, {_rank('key', 'report')} AS pos FROM rows"""

YEARLY_CAUSE_REPORT_FILES_SQL = f"""
WITH counted AS (
  SELECT {_int('p[1]')} AS data_year, {_int('p[15]')} AS cause_bin
  FROM {_split('college_lines')} WHERE len(p) >= 15 AND p[6] = 'M'),
counts AS (
  SELECT data_year, cause_bin, count(*) AS n FROM counted
  WHERE data_year BETWEEN 2005 AND 2012 AND cause_bin IS NOT NULL GROUP BY 1, 2)
SELECT data_year, cause_bin, n, n::DOUBLE / sum(n) OVER (PARTITION BY data_year) AS fraction,
       {_rank('n DESC, cause_bin ASC NULLS LAST', 'data_year')} AS pos
FROM counts"""

COHORT_CAUSE_REPORT_FILE_SQL = f"""
WITH college AS (SELECT file_name, line_no, {_typed(_COLLEGE)} FROM {_split('college_lines')} WHERE len(p) >= 18),
{_cohorts('cohorts_four', False)},
{_members('college', False)}
SELECT cohort_id, label, cause_bin, n, n::DOUBLE / sum(n) OVER (PARTITION BY cohort_id) AS fraction,
       {_rank('n DESC, cause_bin ASC NULLS LAST', 'cohort_id')} AS pos
FROM (SELECT cohort_id, label, cause_bin_39 AS cause_bin, count(*) AS n FROM members GROUP BY 1, 2, 3)"""

# ------------------------------------------------------------------ text reports

WRITE_CAUSE_REPORT_SQL = f"""
WITH ranked AS ({CAUSE_RANKING_PER_YEAR_SQL})
SELECT data_year, 1 AS line_no, 'binID, count, fraction' AS line FROM ranked GROUP BY data_year
UNION ALL
SELECT data_year, pos + 1, concat_ws(', ', coalesce(CAST(cause_bin AS VARCHAR), ''), CAST(n AS VARCHAR),
                                     {_six('fraction')})
FROM ranked"""

WRITE_COHORT_REPORT_SQL = f"""
WITH {_cohorts('cohorts_four', False)},
{_members('death_records', False)},
ranked AS (
  SELECT cohort_id, cause_bin, n, n::DOUBLE / sum(n) OVER (PARTITION BY cohort_id) AS fraction,
         {_rank('n DESC, cause_bin ASC NULLS LAST', 'cohort_id')} AS pos
  FROM (SELECT cohort_id, cause_bin_39 AS cause_bin, count(*) AS n FROM members GROUP BY 1, 2)),
lines AS (
  SELECT 0 AS k1, 0 AS k2, 'binID, count, fraction' AS line
  UNION ALL SELECT cohort_id, 0, line FROM cohorts
  UNION ALL SELECT cohort_id, pos, concat_ws(', ', coalesce(CAST(cause_bin AS VARCHAR), ''), CAST(n AS VARCHAR),
                                                {_six('fraction')}) FROM ranked)
SELECT {_rank('k1, k2')} AS line_no, line FROM lines"""

# ------------------------------------------------------------------ groups compared

_DEATHS = "deaths AS (SELECT DISTINCT ON (record_id) * FROM death_records)"
_DEMOGRAPHICS = "sex, marital_status, race, age_bin_27, edu_2003"

HIGH_SHARE_COHORT_SEARCH_SQL = f"""
WITH {_DEATHS},
flagged AS (SELECT *, coalesce(contains(manner, '2'), FALSE) AS hit FROM deaths),
overall AS (SELECT count(*) AS n, count(*) FILTER (WHERE hit) AS m FROM flagged),
cohorts AS (
  SELECT {_DEMOGRAPHICS}, count(*) FILTER (WHERE hit) AS n_match, count(*) AS n_total,
         grouping({_DEMOGRAPHICS}) AS free,
         CAST(sex IS NULL AS INT) * 16 + CAST(marital_status IS NULL AS INT) * 8 + CAST(race IS NULL AS INT) * 4
           + CAST(age_bin_27 IS NULL AS INT) * 2 + CAST(edu_2003 IS NULL AS INT) AS nulls
  FROM flagged GROUP BY CUBE ({_DEMOGRAPHICS}))
SELECT {_DEMOGRAPHICS}, n_match, n_total, n_match::DOUBLE / n_total AS fraction,
       (n_match::DOUBLE / n_total) / (m::DOUBLE / n) AS lift
FROM cohorts, overall
WHERE free = nulls AND free < 31 AND n_total * 100 >= n AND n_match::HUGEINT * n > n_total::HUGEINT * m"""

EXCESS_DEATHS_BY_CAUSE_SQL = f"""
WITH {_DEATHS},
dated AS (SELECT * FROM deaths WHERE month_of_death BETWEEN 1 AND 12 AND cause_bin_39 IS NOT NULL),
years AS (SELECT CAST(unnest(range(min(data_year), max(data_year) + 1)) AS INT) AS data_year FROM death_records),
counts AS (
  SELECT y.data_year, CAST(m.month AS INT) AS month_of_death, c.cause_bin,
         (SELECT count(*) FROM dated d WHERE d.data_year = y.data_year AND d.month_of_death = m.month
            AND d.cause_bin_39 = c.cause_bin) AS n
  FROM years y, range(1, 13) m(month), (SELECT DISTINCT cause_bin_39 AS cause_bin FROM dated) c)
SELECT a.data_year, a.month_of_death, a.cause_bin, a.n, avg(b.n) AS expected, a.n - avg(b.n) AS excess
FROM counts a JOIN counts b ON a.month_of_death = b.month_of_death AND a.cause_bin = b.cause_bin
  AND b.data_year BETWEEN a.data_year - 5 AND a.data_year - 1
GROUP BY 1, 2, 3, 4"""

AGE_ADJUSTED_COHORT_PROBABILITY_SQL = f"""
WITH {_DEATHS},
aged AS (SELECT * FROM deaths WHERE age_bin_27 <> 27),
{_cohorts('cohorts_four', False)},
{_members('aged', False)},
weights AS (SELECT age_bin_27, count(*) AS w FROM aged GROUP BY 1),
bins AS (SELECT cohort_id, age_bin_27, count(*) AS n, count(*) FILTER (WHERE manner = '1') AS m
         FROM members GROUP BY 1, 2),
totals AS (SELECT cohort_id, sum(m) AS m, sum(n) AS n, sum(w * m::DOUBLE / n) / sum(w) AS adjusted
           FROM bins JOIN weights USING (age_bin_27) GROUP BY 1)
SELECT cohort_id, label, CAST(coalesce(m, 0) AS BIGINT) AS n_match, CAST(coalesce(n, 0) AS BIGINT) AS n_total,
       m::DOUBLE / n AS fraction, adjusted
FROM cohorts LEFT JOIN totals USING (cohort_id)"""

COHORT_CAUSE_SIMILARITY_SQL = f"""
WITH {_DEATHS},
caused AS (SELECT * FROM deaths WHERE cause_bin_39 IS NOT NULL),
{_cohorts('cohorts_four', False)},
{_members('caused', False)},
shares AS (SELECT cohort_id, cause_bin_39 AS cause, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY cohort_id) AS share
           FROM members GROUP BY 1, 2),
filled AS (SELECT DISTINCT cohort_id FROM members)
SELECT a.cohort_id AS cohort_a, b.cohort_id AS cohort_b,
       (SELECT coalesce(sum(least(x.share, y.share)), 0) FROM shares x JOIN shares y USING (cause)
        WHERE x.cohort_id = a.cohort_id AND y.cohort_id = b.cohort_id) AS similarity
FROM filled a JOIN filled b ON a.cohort_id < b.cohort_id"""

NAMED_FIELD_REPORT_BATCH_SQL = f"""
WITH {_HEADER_NAMES},
places AS (SELECT file_name, map_from_entries(list((name, position + 1))) AS place FROM clean_headers GROUP BY 1),
lines AS (SELECT * FROM {_split('kaggle_lines')} JOIN places USING (file_name) WHERE t <> ''),
entries AS (
  SELECT 'by_field' AS report, name AS field, p[position + 1] AS value, contains(p[place['MannerOfDeath']], '2') AS hit
  FROM lines JOIN clean_headers USING (file_name) WHERE name <> 'Id'
  UNION ALL
  SELECT 'two_attributes', 'AgeRecode27', p[place['AgeRecode27']],
         contains(p[place['MaritalStatus']], 'D') AND contains(p[place['Race']], '1') AND contains(p[place['MannerOfDeath']], '2')
  FROM lines WHERE contains(p[place['Sex']], 'M') AND p[place['MaritalStatus']] IS NOT NULL AND p[place['Race']] IS NOT NULL
    AND p[place['MannerOfDeath']] IS NOT NULL)
SELECT report, field, value, count(*) FILTER (WHERE hit) AS n_match, count(*) AS n_total,
       (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS fraction
FROM entries WHERE value IS NOT NULL AND hit IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE hit) > 0"""

# ------------------------------------------------------------------ streaming final states

STREAM_INGEST_RECORDS_SQL = DEDUPE_RECORDS_SQL

STREAM_COUNT_BY_MONTH_SQL = (
    "SELECT month_of_death, count(*) AS n FROM death_records WHERE manner = '3' GROUP BY 1"
)

STREAM_CAUSE_RANKING_SQL = CAUSE_RANKING_SQL

STREAM_COHORT_PROBABILITY_SQL = COHORT_PROBABILITY_SQL

STREAM_COHORT_CAUSE_RANKING_SQL = CAUSE_RANKING_BY_COHORT_SQL

# Every reference statement by the report it checks.
REFERENCE_SQL: dict[str, str] = {
    name[: -len("_SQL")].lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str)
}
