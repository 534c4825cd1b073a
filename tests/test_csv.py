"""Test parsing of landed CSV files. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from reeltrail.functions import csv_text
from reeltrail.schemas import INTERACTION
from tests.builders import files
from tests.comparison import to_row_tuples

HEADER = ",".join(INTERACTION.columns)
SWAPPED_HEADER = HEADER.replace("movie_category,page", "page,movie_category")
CELL_TEXT = st.text(alphabet='a ,"\\\r\n#é', max_size=6)


def parse_reference_rows(body: str) -> list[list[str]]:
    return [row for row in csv.reader(io.StringIO(body, newline="")) if row]


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.lists(st.lists(CELL_TEXT, max_size=4), max_size=5), min_size=20))
@example([[["a"], ['"' * 50_000, "b" * 50_000, ",\n" * 50_000], [""] * 20_000]])
def test_cells_match_python_csv_reader(spark, tables):
    bodies = {}
    for index, rows in enumerate(tables):
        text = io.StringIO()
        csv.writer(text).writerows(rows)
        bodies[str(index)] = text.getvalue()
    body = col("body")
    parsed_df = files(spark, bodies).select(
        "body", csv_text.header(body), transform(csv_text.records(body), csv_text.cells)
    )
    for text, header, records in to_row_tuples(parsed_df):
        assert ([header] if header else []) + records == parse_reference_rows(text)
