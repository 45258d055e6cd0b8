"""The line loaders against a plain-Python reading of the same rules, on random lines."""

from __future__ import annotations

import random
import re

from vitalrecs.schema import COLLEGE, INT_FIELDS, NBER, RECORD_COLUMNS
from vitalrecs.sources.layouts import load_layout, validate_lines

_INT = re.compile(r"-?[0-9]+")


def _py_int(text):
    if text is None or not _INT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def _py_parse(line, layout):
    text = line[:-1] if line.endswith("\r") else line
    parts = text.split(",")
    fields = {}
    for name in RECORD_COLUMNS:
        i = layout.position(name)
        raw = parts[i] if i < len(parts) else None
        fields[name] = _py_int(raw) if name in INT_FIELDS else raw
    if text == "":
        reason = "blank"
    elif len(parts) < layout.min_fields:
        reason = "short"
    elif any(fields[n] is None for n in INT_FIELDS):
        reason = "bad_int"
    else:
        reason = None
    return text, fields, reason


def _random_field(rng):
    # Made-up field texts: valid ints, padded or decimal ints, junk and text codes.
    return rng.choice([
        str(rng.randint(0, 120)), str(-rng.randint(1, 9)), "007", " 7", "7.0", "", "NA", "?", "-", "x",
        "M", "F", "D", "I251", "99999999999", '"S', 'X"',
    ])


def _random_lines(rng, layout, n):
    lines = []
    for _ in range(n):
        width = rng.choice([0, 1, 5, layout.min_fields - 1, layout.min_fields, layout.min_fields + 3])
        line = ",".join(_random_field(rng) for _ in range(width))
        if rng.random() < 0.2:
            line += "\r"
        if rng.random() < 0.05:
            line += "\r"
        lines.append(line)
    return lines


def test_layouts_match_python_parser(spark):
    rng = random.Random(20)
    for layout in (COLLEGE, NBER):
        lines = _random_lines(rng, layout, 400)
        df = spark.createDataFrame(
            [("f", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string"
        )
        checked = {r["line_no"]: r for r in validate_lines(df, layout).collect()}
        loaded = {r["line_no"]: r for r in load_layout(df, layout).collect()}
        for i, line in enumerate(lines):
            text, fields, reason = _py_parse(line, layout)
            got = checked[i + 1]
            assert got["reason"] == reason, (line, got["reason"], reason)
            assert {n: got[n] for n in RECORD_COLUMNS} == fields, line
            if text == "":
                assert i + 1 not in loaded
            else:
                assert {n: loaded[i + 1][n] for n in RECORD_COLUMNS} == fields
