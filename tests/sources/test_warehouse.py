from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, upper, when

from streetledger.operators.changes import (
    compute_changes,
    as_inserts,
    net,
    to_changelog_schema,
)
from streetledger.sources.files import ConcurrentWriteError
from streetledger.sources.warehouse import TableSpec, Warehouse
from tests.support.comparing import collect_tuples

TABLE_SPEC = TableSpec(
    "notes", {"day": "date", "text": "string"}, month_of="day", order=("day",)
)
JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture
def notes(frame):
    return lambda **day_by_text: frame(
        TABLE_SPEC.schema,
        *({"day": day, "text": text} for text, day in day_by_text.items()),
    )


def texts(df) -> list[str]:
    return sorted(text for (text,) in collect_tuples(df.select("text")))


def test_missing_table_reads_as_empty_with_schema(warehouse):
    table = warehouse[TABLE_SPEC]
    assert not table.exists()
    assert (table.read().dtypes, table.read().count()) == (
        list(TABLE_SPEC.schema.items()),
        0,
    )


def test_replace_can_read_from_target_table(warehouse, notes):
    table = warehouse[TABLE_SPEC].replace(notes(a=JANUARY, b=MARCH))
    table.replace(table.read().withColumn("text", upper("text")))
    assert texts(table.read()) == ["A", "B"]


def test_failed_write_leaves_table_unchanged(warehouse, notes):
    table = warehouse[TableSpec("plain", TABLE_SPEC.schema)].replace(
        notes(a=JANUARY), writer="first"
    )
    failing_df = warehouse.spark.range(100).select(
        lit(MARCH).alias("day"),
        when(col("id") == 99, raise_error("staged crash")).otherwise("b").alias("text"),
    )
    with pytest.raises(Exception, match="staged crash"):
        table.replace(failing_df, writer="second")
    assert (texts(table.read()), table.note("writer")) == (["a"], "first")


def test_replace_months_does_not_rewrite_other_partitions(warehouse, notes):
    table = warehouse[TABLE_SPEC].replace(notes(a=JANUARY, b=FEBRUARY, c=MARCH))
    january_files = table.read({JANUARY}).inputFiles()
    table.replace_months({FEBRUARY, MARCH}, notes(d=MARCH))
    assert texts(table.read()) == ["a", "d"]
    assert table.months() == {JANUARY, MARCH}
    assert table.read({JANUARY}).inputFiles() == january_files


def test_write_sorts_across_files_and_splits_skewed_day(warehouse, notes, as_if_large):
    random = Random(0)
    days = [
        JANUARY + timedelta(random.choice([40, 40, random.randrange(80)]))
        for _ in range(600)
    ]
    table = warehouse[TABLE_SPEC].replace(
        notes(**{str(index): day for index, day in enumerate(days)})
    )
    file_tables = [
        pq.ParquetFile(file).read()
        for path in table.paths()
        for file in sorted(Path(path).glob("*.parquet"))
    ]
    assert [
        day for file_table in file_tables for day in file_table["day"].to_pylist()
    ] == sorted(days)
    assert max(map(len, file_tables)) < 300


def test_compaction_respects_write_threshold_and_preserves_rows_and_metadata(
    warehouse, notes
):
    table = (
        warehouse[TABLE_SPEC]
        .append(notes(a=JANUARY, b=MARCH))
        .append(notes(c=JANUARY), batch_id=7)
    )
    assert len(table.compact(most_writes=2).paths()) == 3
    assert len(table.compact(most_writes=1).paths()) == 2
    assert (texts(table.read()), table.note("batch_id")) == (["a", "b", "c"], 7)


def test_derived_table_recomputes_only_changed_partitions(warehouse, notes):
    source = warehouse[TABLE_SPEC]
    derived = warehouse[TableSpec("derived", TABLE_SPEC.schema, month_of="day")]
    transform_inputs = []

    def transform(df):
        transform_inputs.append(texts(df))
        return df

    derived.follow(source.replace(notes(a=JANUARY, b=FEBRUARY)), transform)
    derived.follow(source.replace_months({FEBRUARY}, notes(c=MARCH)), transform)
    derived.follow(source, transform)
    assert transform_inputs == [["a", "b"], ["c"], []]
    assert texts(derived.read()) == ["a", "c"]


def test_cleanup_retains_previous_snapshot_and_files_from_earlier_runs(
    spark, warehouse, notes
):
    [earlier_run_path] = warehouse[TABLE_SPEC].replace(notes(a=JANUARY)).paths()
    table = Warehouse(spark, warehouse.path)[TABLE_SPEC]
    first, second, third = (
        table.replace(notes(a=JANUARY)).paths()[0] for _ in range(3)
    )
    assert [
        Path(path).exists() for path in (earlier_run_path, first, second, third)
    ] == [True, False, True, True]
    unused_paths = warehouse.unused_paths()
    assert {earlier_run_path, second} <= set(unused_paths)
    assert not any(third.startswith(path) for path in unused_paths)


def test_concurrent_write_rejects_later_commit(warehouse):
    def publish_competing_snapshot(path: str) -> None:
        warehouse.snapshots("shared").publish(
            lambda path: None, notes={"writer": "faster"}
        )

    with pytest.raises(ConcurrentWriteError):
        warehouse.snapshots("shared").publish(publish_competing_snapshot)
    assert warehouse.snapshots("shared").current().notes == {"writer": "faster"}


def test_ignores_unrelated_files_in_commit_log(spark, warehouse, notes):
    warehouse[TABLE_SPEC].replace(notes(a=JANUARY))
    for name in ("note.txt", "00000009.json.bak"):
        Path(warehouse.path, TABLE_SPEC.name, "log", name).touch()
    assert texts(
        Warehouse(spark, warehouse.path)[TABLE_SPEC].append(notes(b=MARCH)).read()
    ) == ["a", "b"]


def test_changelog_is_merged_on_read_and_compaction_skips_large_write(spark, warehouse):
    table = warehouse[
        TableSpec("numbers", to_changelog_schema({"id": "bigint"}), fold=net)
    ]
    [large_write_path] = table.append(as_inserts(spark.range(100_000))).paths()
    table.append(compute_changes(spark.range(2), spark.range(-1, 0)))
    assert len(table.compact(most_writes=1).paths()) == 2
    table.append(compute_changes(spark.range(-1, 0), spark.range(1)))
    assert table.compact(most_writes=1).paths()[:-1] == [large_write_path]
    assert collect_tuples(table.read_added()) == [(1, -1)]
    assert sorted(
        collect_tuples(table.read(narrow=lambda df: df.filter("id < 3")))
    ) == [(0, 1), (2, 1)]
