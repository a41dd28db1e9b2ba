"""Test row numbering of report sheets before writing and when reading back."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import row_multiset, make_df
from tieout.operators.running import add_row_numbers
from tieout.sinks.reports import SHEET_ROWS_SCHEMA, read_sheets, write_sheets
from tieout.workspace import get_checkpoint_dir

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_row_numbering_does_not_checkpoint_uncompressed_lines(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_paths = set(checkpoint_dir.iterdir())
    row_count = 5000
    width = 400
    lines_df = spark.range(row_count).selectExpr(
        "'sheet' AS name", f"lpad(id, {width}, '0') AS line"
    )
    numbered_df = add_row_numbers(lines_df, ["name"], ["line"], "row_no")
    assert (
        numbered_df.filter("row_no = bigint(right(line, 9)) + 1").count() == row_count
    )
    part_files = (
        path
        for new_dir in set(checkpoint_dir.iterdir()) - existing_paths
        for path in new_dir.glob("part-*")
    )
    assert sum(path.stat().st_size for path in part_files) < row_count * width / 4


def test_multiline_rows_keep_row_numbers_across_part_files(spark, tmp_path):
    day = date(2023, 3, 24)
    lines = (f'"A\n{i}";NA' if i % 3 else f"B{i};NA" for i in range(200))
    rows = [
        ("missing_in_book", day, *numbered_line)
        for numbered_line in enumerate(lines, start=1)
    ]
    write_sheets(make_df(spark, rows, **SHEET_ROWS_SCHEMA), str(tmp_path), [day])
    assert len(list(tmp_path.rglob("part-*"))) > 1
    assert row_multiset(read_sheets(spark, str(tmp_path))) == row_multiset(rows)
