import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from wxlake.operators import validate

GOOD = "ST1;2020-01-0{d};1.0;;2.5;-1.5;10;SITE;1.5,2.5;US"
BAD = "short;row"
HEADER = "GHCN_DIN;a;b;c;d;e;f;g;h;i"


def _files():
    """Station files made up for the test, one per rule."""
    f = {}
    f["crlf_bom.csv"] = ["﻿" + HEADER + "\r", GOOD.format(d=1) + "\r", "", "   ", GOOD.format(d=2) + "\r"]
    f["run_99_1_99.csv"] = [HEADER] + [BAD] * 99 + [GOOD.format(d=3)] + [BAD] * 99 + [GOOD.format(d=4)]
    f["run_with_header.csv"] = [HEADER, GOOD.format(d=5)] + [BAD] * 50 + ["GHCN_DIN;x"] + [BAD] * 50 + [GOOD.format(d=6)]
    f["wrong_width.csv"] = ["GHCN_DIN;a;b", GOOD.format(d=1)]
    f["wrong_marker.csv"] = [" ghcn_din;a;b;c;d;e;f;g;h;i", GOOD.format(d=1)]
    f["leading_space.csv"] = ["", "  GHCN_DIN;a;b;c;d;e;f;g;h;i", GOOD.format(d=7), GOOD.format(d=7), 'X;2020;1;2;3;4;5;"A;B";1,2;CA']
    f["blank_only.csv"] = ["", " "]
    return f


@pytest.fixture(scope="module")
def crafted(spark):
    rows = [(name, no, 0, line) for name, lines in _files().items() for no, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, byte_offset bigint, line string")


def _expected(raw_rows):
    by_file = defaultdict(list)
    for r in raw_rows:
        by_file[r.file_name].append((r.line_no, r.line))
    return {f: brute.load_file(lines) for f, lines in by_file.items()}


def test_counts_add_up(spark, crafted):
    files = crafted.select("file_name").distinct()
    headers = validate.check_headers(files, crafted)
    lines = validate.validated_lines(crafted, headers)
    counts = validate.ingest_counts(headers, crafted, lines).collect()
    totals = {r.file_name: r["count"] for r in crafted.groupBy("file_name").count().collect()}
    for r in counts:
        assert r.headers + r.rejected + r.accepted + r.ignored == totals[r.file_name]
    status = {r.file_name: r.status for r in counts}
    assert status["run_99_1_99.csv"] == "completed"
    assert status["run_with_header.csv"] == "aborted"
    assert status["wrong_marker.csv"] == "skipped"
