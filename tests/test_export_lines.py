"""Export-line parsing against Python's csv module on lines built here (made up for the test)."""

from __future__ import annotations

import csv
import re

from nutriseg.schema import EXPORT_HEADER, LOADED_COLUMNS, NUTRIENT_COLUMNS
from nutriseg.sources.export_lines import parse_export_lines, typed_fields

NUMBER = re.compile(r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)$")


def reference_status(line_no: int, line: str):
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1 or text == EXPORT_HEADER:
        return "header", len(next(csv.reader([text]))) if text else 0
    if text == "":
        return "empty", 0
    fields = next(csv.reader([text]))
    if len(fields) != len(LOADED_COLUMNS):
        return "field_count", len(fields)
    code = fields[0]
    if code and not (code.isdigit() and int(code) <= 2**63 - 1):
        return "bad_number", len(fields)
    for c in NUTRIENT_COLUMNS:
        v = fields[LOADED_COLUMNS.index(c)]
        if v and not NUMBER.match(v):
            return "bad_number", len(fields)
    return "ok", len(fields)


def data_line(code="2000000000017", name="Plain", nutrient="1.5", cats="Snacks"):
    return ",".join([code, name] + [nutrient] * 15 + [cats])


LINES = [
    EXPORT_HEADER,
    data_line(),
    data_line() + "\r",
    data_line(name='"Crisps, salted"', cats='"Snacks, Salty snacks"'),
    data_line(name='"Say ""hello"""'),
    data_line(code="007"),
    data_line(code=""),
    data_line(code="99999999999999999999"),
    data_line(code="12a"),
    data_line(nutrient="abc"),
    data_line(nutrient="1.2.3"),
    data_line(nutrient="12 g"),
    data_line(nutrient="-"),
    data_line(nutrient="NaN"),
    data_line(nutrient="-Infinity"),
    data_line(nutrient="1e+300"),
    data_line(nutrient="1,5"),
    data_line(nutrient=""),
    "",
    "\r",
    EXPORT_HEADER + "\r",
    "2000000000017,truncated,1.0",
]


def test_statuses_match_reference(spark):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(LINES)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r["line_no"]: (r["status"], r["n_fields"]) for r in parse_export_lines(df).collect()}
    for i, line in enumerate(LINES):
        want_status, want_n = reference_status(i + 1, line)
        assert got[i + 1][0] == want_status, (line, got[i + 1])
        if want_status not in ("header",):
            assert got[i + 1][1] == want_n, (line, got[i + 1])


def test_typed_values(spark):
    lines = [
        ("f.csv", 2, data_line(code="007", name='"Say ""hi"", ok"', nutrient="1e+300")),
        ("f.csv", 3, data_line(name="", nutrient="NaN")),
    ]
    df = parse_export_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    out = {r["line_no"]: r for r in df.select("line_no", *typed_fields(df)).collect()}
    assert out[2]["code"] == 7
    assert out[2]["product_name"] == 'Say "hi", ok'
    assert out[2]["fat_100g"] == 1e300
    assert out[3]["product_name"] is None
    assert out[3]["fat_100g"] != out[3]["fat_100g"]
