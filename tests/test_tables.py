"""Test tables, their data quality rules, and the load, merge and export jobs."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from framemill.plans.merge import file_table, merge_catalog, quarantine_table
from framemill.sinks.catalog import table_details
from framemill.sinks.tables import Table
from framemill.storage.locations import escape_glob
from tests.support.footage import sha512
from tests.support.rows import to_multiset, file_row, frame, notification_row
from tests.support.stops import stop_before_commit


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "k string, v int").coalesce(1)


@pytest.mark.parametrize("format", ["parquet", "orc", "json"])
def test_writes_combine_into_one_directly_readable_folder(
    spark, tmp_path, pairs, format
):
    location = str(tmp_path / "odd {a,b} [1] 100%20 `name`")
    name = f"combined_{format}"
    options = {"comment": "it's \\ odd", "schema": "k string, v int"}
    table = Table(spark, location, "k", name, format=format, **options)
    table.append(pairs(("dropped", 0)))
    table.replace(pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    snapshot_df = table.read()
    table.upsert(pairs(("a", 5), ("d", 6)))
    table.append(pairs(("a", 7)))
    table.upsert(pairs(("d", 8)), keys=pairs(("b", 0), ("d", 0)))

    expected = to_multiset([("a", 5), ("a", 7), ("c", 4), ("d", 8)])
    details = table_details(spark, name)
    assert (
        to_multiset(Table(spark, location).read())
        == to_multiset(spark.table(name), "k", "v")
        == expected
    )
    assert (
        to_multiset(spark.read.load(escape_glob(details["Location"]), format), "k", "v")
        == expected
    )
    assert (details["Type"], details["Provider"]) == ("EXTERNAL", format)
    assert spark.catalog.getTable(name).description == table.comment
    assert to_multiset(snapshot_df) == to_multiset(
        [("a", 1), ("a", 2), ("b", 3), ("c", 4)]
    )


def test_declared_schema_fills_missing_columns_and_rejects_unknown_columns(
    spark, tmp_path, pairs
):
    table = Table(spark, str(tmp_path), schema="k string, v bigint, w string")
    assert to_multiset(table.append(pairs(("a", 1)))) == to_multiset([("a", 1, None)])
    with pytest.raises(ValueError, match="stranger"):
        table.append(pairs(("b", 2)).withColumn("stranger", F.lit(0)))


def test_rejects_name_used_by_another_table(spark, tmp_path, pairs):
    pairs(("theirs", 1)).write.saveAsTable("taken")
    with pytest.raises(ValueError, match="another table"):
        Table(spark, str(tmp_path), name="taken").replace(pairs(("ours", 2)))
    assert to_multiset(spark.table("taken")) == to_multiset([("theirs", 1)])


def test_skips_write_with_duplicate_idempotency_token(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    table.append(pairs(("a", 1)), token="batch_0")
    assert to_multiset(table.append(pairs(("a", 2)), token="batch_0")) == to_multiset(
        [("a", 1)]
    )
    assert to_multiset(table.read()) == to_multiset([("a", 1)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    table.replace(pairs(("a", 1)))
    with pytest.raises(Exception, match="lost"):
        table.replace(pairs(("b", 2)).filter(F.isnull(F.raise_error("lost"))))
    with stop_before_commit():
        table.replace(pairs(("c", 3)))
    assert to_multiset(table.read()) == to_multiset([("a", 1)])


def test_reading_unwritten_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_conflicting_concurrent_write_is_not_committed(spark, tmp_path, pairs):
    class WriteConflictTable(Table):
        def _store(self, *args):
            Table(spark, self.location).append(pairs(("theirs", 1)))
            return super()._store(*args)

    Table(spark, str(tmp_path)).replace(pairs())
    with pytest.raises(FileExistsError, match="another job"):
        WriteConflictTable(spark, str(tmp_path)).append(pairs(("ours", 2)))
    assert to_multiset(Table(spark, str(tmp_path)).read()) == to_multiset(
        [("theirs", 1)]
    )


def test_retrying_interrupted_merge_is_idempotent(spark, tmp_path):
    catalog = file_table(spark, str(tmp_path / "catalog"))
    catalog.replace(frame(spark, "video_catalog", [file_row("a"), file_row("b")]))
    rows = [
        notification_row(1, "a", hours=1, length=5),
        notification_row(2, "c"),
        notification_row(3, None),
    ]
    notifications_df = frame(
        spark,
        "video_arrivals",
        [*rows, notification_row(4, "b", modificationTime=None)],
    )

    with stop_before_commit("catalog"):
        merge_catalog(catalog, notifications_df)
    merged_df = merge_catalog(catalog, notifications_df)
    rerun_df = merge_catalog(catalog, notifications_df)

    expected = [("a", 5, "updated"), ("b", 1, "unchanged"), ("c", 1, "inserted")]
    assert to_multiset(merged_df, "path", "length", "action") == to_multiset(expected)
    assert to_multiset(rerun_df) == to_multiset(
        catalog.read().withColumn("action", F.lit("unchanged"))
    )
    assert to_multiset(catalog.read()) == to_multiset(merged_df.drop("action"))
    quarantined_df = quarantine_table(catalog).read()
    assert to_multiset(quarantined_df, "arrival_id", "reason") == to_multiset(
        [(3, "no path"), (4, "no time")]
    )
