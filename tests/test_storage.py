"""Tests for stored tables: upserts, idempotent reruns and resumed jobs."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import golden, messy
from tests.support import (
    make_arrow_table,
    row_multiset,
    make_df,
    run_sql,
    run_spec_query,
    write_tables,
)
from tieout.errors import SchemaMismatchError
from tieout.ledgers import Ledgers
from tieout.plans.books import book_positions, export_book_positions
from tieout.plans.books.storage import (
    BOOK_TABLES,
    load_books,
    read_snapshot,
    get_snapshot_schema,
)
from tieout.plans.breaks.register import (
    get_break_register,
    merge_breaks,
    update_break_register,
)
from tieout.plans.comparisons import late_postings
from tieout.plans.feeds.quality import write_quarantine
from tieout.plans.funds.registry import update_registry_history
from tieout.rules import DEFAULT_RULES
from tieout.sinks.keyed import KeyedTable
from tieout.sources.tables import TableFolder
from tieout.specs import build_spec_sql

KEY_VALUE_SCHEMA = {"key": "int", "value": "int"}


def files(folder):
    return set(Path(folder).rglob("*"))


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_keyed_table_upserts_and_deletes_match_dict(spark, tmp_path, partition_by):
    rng, expected = random.Random(0), {}
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], partition_by, compact_every=3
    )
    assert table.read().isEmpty()
    for batch in range(8):
        rows = {rng.randrange(6): rng.choice([batch, None]) for _ in range(batch % 4)}
        deleted_keys = rng.sample(range(6), 2)
        deletes_df = make_df(spark, [(key,) for key in deleted_keys], key="int")
        table.upsert(
            make_df(spark, rows.items(), **KEY_VALUE_SCHEMA), removed=deletes_df
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | rows
        assert row_multiset(table.read()) == row_multiset(expected.items())
    assert {path.name for path in tmp_path.iterdir()} == {"base=0", "base=3", "base=6"}


def test_compaction_skips_unchanged_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], ["key"], compact_every=2
    )
    table.upsert(make_df(spark, [(1, 1), (2, 2), (3, 3)], **KEY_VALUE_SCHEMA))
    for value in range(4):
        table.upsert(
            make_df(spark, [(2, value)], **KEY_VALUE_SCHEMA),
            removed=make_df(spark, [(3,)], key="int"),
        )
    assert row_multiset(table.read()) == row_multiset([(1, 1), (2, 3)])
    assert list(tmp_path.glob("*/*/key=1")) == [tmp_path / "base=0/batch=0/key=1"]
    assert len(table.read().inputFiles()) == 2


def test_keyed_table_ignores_uncommitted_and_duplicate_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(make_df(spark, [(1, 1)], **KEY_VALUE_SCHEMA), batch=0)
    # Simulate the partial files left by an interrupted write.
    for folder in ("base=0/batch=1", "base=1/batch=1"):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "part-0.parquet").write_text("cut off")
    assert table.read().collect() == [(1, 1)]
    table.upsert(make_df(spark, [(1, 2)], **KEY_VALUE_SCHEMA), batch=1)
    table.upsert(make_df(spark, [(1, 3)], **KEY_VALUE_SCHEMA), batch=1)
    assert table.read().collect() == [(1, 2)]


@pytest.mark.parametrize(
    "update, name",
    [
        (update_break_register, "break_register_upsert"),
        (update_registry_history, "fund_registry_history"),
    ],
)
def test_daily_merges_are_resumable_and_idempotent(
    spark, messy_dir, tmp_path, update, name
):
    source = TableFolder(spark, messy_dir)
    update(Ledgers(source, DEFAULT_RULES, messy.DAYS[:4]), str(tmp_path))
    partial_run_files = files(tmp_path)
    update(Ledgers(source, DEFAULT_RULES), str(tmp_path))
    full_run_files = files(tmp_path)
    stored_df = update(Ledgers(source, DEFAULT_RULES), str(tmp_path))
    assert partial_run_files < full_run_files == files(tmp_path)
    assert row_multiset(stored_df) == row_multiset(run_spec_query(messy_dir, name))


def test_break_opens_closes_and_reopens(spark, tmp_path):
    register = get_break_register(spark, str(tmp_path))
    days = [date(2023, 3, day) for day in (17, 20, 21)]
    entries = []
    for day, diffs in [(days[0], [1]), (days[0], [9]), (days[1], []), (days[2], [-2])]:
        rows = [("1", "A", diff) for diff in diffs]
        breaks_df = make_df(
            spark, rows, tax_id="string", instrument_code="string", diff="decimal(28,8)"
        )
        merge_breaks(register, breaks_df, day)
        entries.append(register.read().first()[2:])
    assert entries == [
        ("open", days[0], days[0], None, 1, 1, 1),
        ("open", days[0], days[0], None, 1, 1, 1),
        ("closed", days[0], days[0], days[1], 1, 1, 1),
        ("open", days[0], days[2], None, 2, 2, -2),
    ]


def test_late_postings_are_cumulative_and_idempotent(spark, tmp_path):
    folder = write_tables(tmp_path / "in", **messy.tables(seed=2))
    store = late_postings.get_reconciliation_store(spark, str(tmp_path / "store"))
    job_args = (TableFolder(spark, folder), DEFAULT_RULES, store)
    late_postings.store_on_time_state(*job_args)
    assert not late_postings.apply_late_postings(*job_args).isEmpty()
    files_before_rerun = files(tmp_path)
    assert late_postings.apply_late_postings(*job_args).isEmpty()
    assert files(tmp_path) == files_before_rerun

    late_lots = [
        (*lot[:5], "2023-04-30") for lot in messy.tables(seed=3)["position_history"]
    ]
    write_tables(folder, part=1, position_history=late_lots)
    late_postings.apply_late_postings(*job_args)
    assert row_multiset(store.read().drop("on_time_qty")) == row_multiset(
        run_spec_query(folder, "reconcile_instruments")
    )


def test_stored_reconciliation_picks_up_new_dates(spark, tmp_path):
    store = late_postings.get_reconciliation_store(spark, str(tmp_path / "store"))
    days = [date(2023, 3, 23), date(2023, 3, 24)]
    for available_days in (days[:1], days):
        tables = golden.tables(available_days)
        tables["position_history"] += [
            (day, 1, 101, "2", None, "2023-04-30") for day in available_days
        ]
        folder = write_tables(tmp_path / "in", **tables)
        job_args = (TableFolder(spark, folder), DEFAULT_RULES, store)
        late_postings.store_on_time_state(*job_args)
        changes_df = late_postings.apply_late_postings(*job_args).select(
            "as_of_date", "diff_after"
        )
        assert changes_df.collect() == [(available_days[-1], 0)]
    assert row_multiset(store.read().drop("on_time_qty")) == row_multiset(
        run_spec_query(folder, "reconcile_instruments")
    )


def test_quarantine_rerun_does_not_duplicate_lines(
    spark, messy_dir, golden_dir, tmp_path
):
    for data_dir in (messy_dir, messy_dir, golden_dir):
        stored_df = write_quarantine(
            Ledgers.open(spark, data_dir, DEFAULT_RULES), str(tmp_path)
        )
        assert row_multiset(stored_df) == row_multiset(
            run_spec_query(data_dir, "quarantine_feed_lines")
        )


def test_reloading_books_overwrites_date_partition(spark, tmp_path):
    days = [date(2023, 3, 23), date(2023, 3, 24)]
    output = str(tmp_path / "out")
    load_books(
        TableFolder(spark, write_tables(tmp_path / "both", **golden.tables(days))),
        output,
    )
    corrected_tables = golden.tables(days[1:])
    corrected_tables["position_history"] = corrected_tables["position_history"][:2]
    load_books(
        TableFolder(spark, write_tables(tmp_path / "one", **corrected_tables)), output
    )
    lot_counts_df = (
        read_snapshot(spark, output, "position_history").groupBy("as_of_date").count()
    )
    assert dict(lot_counts_df.collect()) == {days[0]: len(golden.LOTS), days[1]: 2}
    assert read_snapshot(spark, output, "persons").count() == len(golden.CLIENTS)


def test_books_snapshot_can_be_used_as_input(spark, messy_dir, tmp_path):
    source = TableFolder(spark, messy_dir)
    load_books(source, str(tmp_path))
    source.read("excluded_clients").write.parquet(
        str(tmp_path / "excluded_clients.parquet")
    )
    assert row_multiset(book_positions(spark, str(tmp_path))) == row_multiset(
        run_spec_query(messy_dir, "book_positions")
    )


def test_empty_books_load_with_expected_schema(spark, empty_dir, tmp_path):
    load_books(TableFolder(spark, empty_dir), str(tmp_path))
    for table in BOOK_TABLES:
        stored_df = read_snapshot(spark, str(tmp_path), table)
        assert stored_df.isEmpty() and dict(stored_df.dtypes) == get_snapshot_schema(
            table
        )


def test_load_books_rejects_schema_mismatch(spark, tmp_path):
    folder = write_tables(tmp_path / "in")
    invalid_table = make_arrow_table({"person_id": "bigint", "tax_id": "bigint"}, [])
    pq.write_table(invalid_table, f"{folder}/persons.parquet/0.parquet")
    with pytest.raises(
        SchemaMismatchError, match="person_name is absent.*tax_id is bigint"
    ):
        load_books(TableFolder(spark, folder), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_repeated_exports_each_contain_full_table(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, totals = run_sql(
        data_dir,
        f"""SELECT strftime(as_of_date, '%Y%m%d'), count(*), sum(quantity),
                   strftime(min(maturity_date), '%Y/%m/%d'),
                   strftime(max(maturity_date), '%Y/%m/%d')
            FROM ({build_spec_sql("book_positions")}) GROUP BY as_of_date""",
    )
    exports_df = export_book_positions(spark, data_dir)
    assert row_multiset(exports_df.drop("run_id")) == row_multiset(
        (export_no, *row) for export_no in (1, 2) for row in totals
    )
    runs = exports_df.select("export_no", "run_id").distinct().collect()
    assert len(runs) == len({run_id for _, run_id in runs}) == 2
