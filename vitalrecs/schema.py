"""Record schema and the positional layouts of the delimited source files.

A death record has 18 coded fields. The same fields appear in three source
layouts at different zero-based positions, and in the export layout in record
field order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 18 record fields in record field order, with their Spark types.
RECORD_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("edu_1989", T.IntegerType()),
    ("edu_2003", T.IntegerType()),
    ("edu_flag", T.IntegerType()),
    ("month_of_death", T.IntegerType()),
    ("sex", T.StringType()),
    ("age", T.IntegerType()),
    ("age_bin_52", T.IntegerType()),
    ("age_bin_27", T.IntegerType()),
    ("marital_status", T.StringType()),
    ("day_of_week", T.IntegerType()),
    ("data_year", T.IntegerType()),
    ("manner", T.StringType()),
    ("cause_code", T.StringType()),
    ("cause_bin_352", T.IntegerType()),
    ("cause_bin_113", T.IntegerType()),
    ("cause_bin_39", T.IntegerType()),
    ("race", T.IntegerType()),
    ("hispanic_code", T.IntegerType()),
)

RECORD_COLUMNS: tuple[str, ...] = tuple(name for name, _ in RECORD_FIELDS)
INT_FIELDS: tuple[str, ...] = tuple(
    name for name, dtype in RECORD_FIELDS if isinstance(dtype, T.IntegerType)
)
STRING_FIELDS: tuple[str, ...] = tuple(
    name for name, dtype in RECORD_FIELDS if isinstance(dtype, T.StringType)
)

# Column order of the stored death_records table.
DEATH_RECORD_COLUMNS: tuple[str, ...] = (
    "record_id", "data_year", "edu_1989", "edu_2003", "edu_flag",
    "month_of_death", "sex", "age", "age_bin_52", "age_bin_27",
    "marital_status", "day_of_week", "manner", "cause_code", "cause_bin_352",
    "cause_bin_113", "cause_bin_39", "race", "hispanic_code", "source_file",
    "loaded_at",
)

CAUSE_GRANULARITIES: tuple[int, ...] = (39, 113, 352)


@dataclass(frozen=True)
class Layout:
    """Zero-based positions of the 18 record fields in one delimited layout."""

    name: str
    positions: dict[str, int]
    min_fields: int

    def position(self, field: str) -> int:
        return self.positions[field]


# Year-first 18-field files.
COLLEGE = Layout(
    "college",
    {
        "data_year": 0, "edu_1989": 1, "edu_2003": 2, "edu_flag": 3,
        "month_of_death": 4, "sex": 5, "age": 6, "age_bin_52": 7,
        "age_bin_27": 8, "marital_status": 9, "day_of_week": 10, "manner": 11,
        "cause_code": 12, "cause_bin_352": 13, "cause_bin_113": 14,
        "cause_bin_39": 15, "race": 16, "hispanic_code": 17,
    },
    18,
)

# 38-field files with a record id first; the other fields are further codes.
KAGGLE = Layout(
    "kaggle",
    {
        "edu_1989": 2, "edu_2003": 3, "edu_flag": 4, "month_of_death": 5,
        "sex": 6, "age": 8, "age_bin_52": 10, "age_bin_27": 11,
        "marital_status": 15, "day_of_week": 16, "data_year": 17, "manner": 19,
        "cause_code": 24, "cause_bin_352": 25, "cause_bin_113": 26,
        "cause_bin_39": 28, "race": 31, "hispanic_code": 37,
    },
    38,
)

# Long public-use files of 116 or more fields.
NBER = Layout(
    "nber",
    {
        "edu_1989": 1, "edu_2003": 2, "edu_flag": 3, "month_of_death": 4,
        "sex": 5, "age": 6, "age_bin_52": 8, "age_bin_27": 9,
        "marital_status": 13, "day_of_week": 14, "data_year": 15, "manner": 17,
        "cause_code": 22, "cause_bin_352": 23, "cause_bin_113": 24,
        "cause_bin_39": 26, "race": 109, "hispanic_code": 115,
    },
    116,
)

# The export layout: the 18 fields in record field order.
EXPORT = Layout("export", {name: i for i, name in enumerate(RECORD_COLUMNS)}, 18)

LAYOUTS: dict[str, Layout] = {
    layout.name: layout for layout in (COLLEGE, KAGGLE, NBER, EXPORT)
}

# Columns of a typed table loaded from line files.
LINE_KEY_COLUMNS: tuple[str, ...] = ("file_name", "line_no")
TYPED_LINE_COLUMNS: tuple[str, ...] = LINE_KEY_COLUMNS + RECORD_COLUMNS
