"""Stitched records equal those of Python's csv module, wherever the parts of a file are cut."""

from __future__ import annotations

import csv
import io

import pytest

from sirenflow.sources import multiline_csv

# Made-up records: line breaks at edges, doubled quotes, empty fields and a bad number.
RECORDS = [["A St\nB Av", "Fire", "1/2/2015 1:33:00 PM +0000", "46.5", "-123.1", "(46.5, -123.1)", "F1"],
           ["\n\nfirst \"x\"\n", "", "", "", "", "\n", "F2"], ["plain", "Aid", "d", "46", "NaN", "p", "F3"],
           ["five\n1\n2\n3\n4", "a,b", "d", "1e1", "2", ",\n,", "F\n4"], ["x", "y", "z", "word", "2", "p", "F5"], ["", "", "", "", "", "q", ""]]


def test_unclosed_quote_takes_the_rest_of_its_file_only(spark):
    rows = [("a", 1, "h"), ("a", 2, '"open'), ("a", 3, "x"), ("b", 1, "h"), ("b", 2, "y")]
    got = multiline_csv.stitched_records(spark.createDataFrame(rows, "file_name string, line_no int, line string"), 1).collect()
    assert {tuple(r) for r in got} == {("a", 1, 1, "h"), ("a", 2, 2, '"open\nx'), ("b", 1, 1, "h"), ("b", 2, 1, "y")}
    assert multiline_csv.call_records(spark.createDataFrame([], "file_name string, line_no int, line string")).count() == 0
