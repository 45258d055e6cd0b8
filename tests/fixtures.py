"""Small hand-made tables for the tests, written as a data folder of Parquet files.

Every row here is invented for the tests; the codes carry no medical meaning.
"""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vitalrecs.schema import COLLEGE, DEATH_RECORD_COLUMNS
from vitalrecs.sources.layouts import load_layout

# Twelve year-first records (made up for the tests). Rows 3, 4, 5 and 9 are
# in both the middle and old age bands; row 4 is in both education levels;
# row 6 has flag 2 with disagreeing codes; row 11 is outside every band;
# row 12 has manner 23, which separates substring from exact matching.
GOLDEN_LINES = [
    "2005,0,6,1,1,M,22,30,10,S,1,3,X95,300,100,30,1,6",
    "2005,0,4,1,1,M,37,33,13,D,2,2,X70,290,99,29,1,6",
    "2006,0,8,1,2,M,42,34,14,D,2,2,X72,291,99,29,1,9",
    "2006,10,0,0,2,M,44,34,14,M,3,2,X74,292,99,29,1,7",
    "2005,0,3,1,3,M,57,37,17,M,7,3,X99,301,101,30,2,7",
    "2006,16,1,2,12,M,62,38,18,W,7,7,I21,150,50,20,2,7",
    "2005,0,2,1,12,F,19,29,9,S,1,3,X95,300,100,30,1,5",
    "2006,8,0,0,6,F,27,31,11,M,4,1,V43,250,90,25,1,1",
    "2005,0,6,1,6,F,47,35,15,D,5,2,X61,289,98,29,1,6",
    "2006,0,6,1,7,F,101,46,26,W,6,7,I25,151,51,20,1,6",
    "2005,0,9,1,8,M,999,52,27,U,9,7,R99,240,89,24,6,9",
    "2006,0,5,1,9,M,24,30,10,S,6,23,Y09,302,101,30,1,6",
]

# Five-field cohorts (made up for the tests).
GOLDEN_FIVE = [
    "a,young,white,higherEdu,M",
    "b,old,black,noHigherEdu,M",
    "c,middle,white,noHigherEdu,M",
    "d,middle,white,higherEdu,M",
    "e,young,japanese,higherEdu,F",
]

# Four-field cohorts (made up for the tests).
GOLDEN_FOUR = [
    "a,white,higherEdu,M",
    "b,hispanic,noHigherEdu,F",
    "c,chinese,higherEdu,M",
]


def write_data_dir(
    spark: SparkSession,
    college: list[str],
    five: list[str],
    four: list[str],
    kaggle: list[tuple[str, str]] | None = None,
    headers: list[tuple[str, str]] | None = None,
) -> str:
    """Write the line tables and a death_records table derived from the college lines."""
    root = tempfile.mkdtemp(prefix="vitalrecs-fixture-")
    lines = spark.createDataFrame(
        [("college/f.csv", i + 1, line) for i, line in enumerate(college)],
        "file_name string, line_no long, line string",
    )
    lines.write.parquet(f"{root}/college_lines.parquet")
    records = load_layout(lines, COLLEGE).select(
        F.col("line_no").alias("record_id"),
        "*",
        F.lit("f.csv").alias("source_file"),
        F.lit(datetime.datetime(2007, 1, 1)).alias("loaded_at"),
    )
    records.select(*DEATH_RECORD_COLUMNS).write.parquet(f"{root}/death_records.parquet")
    for name, rows in (("cohorts_five", five), ("cohorts_four", four)):
        spark.createDataFrame(
            [(i + 1, line) for i, line in enumerate(rows)], "line_no long, line string"
        ).write.parquet(f"{root}/{name}.parquet")
    if kaggle is not None:
        spark.createDataFrame(
            [(f, i + 1, line) for i, (f, line) in enumerate(kaggle)],
            "file_name string, line_no long, line string",
        ).write.parquet(f"{root}/kaggle_lines.parquet")
    if headers is not None:
        spark.createDataFrame(headers, "file_name string, header string").write.parquet(
            f"{root}/kaggle_headers.parquet"
        )
    return root
