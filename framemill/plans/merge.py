"""Merge file notifications into tables that hold the latest version of each file.

A merge rewrites only the data files with changed rows and commits atomically. It is idempotent:
notifications that have already been merged are no longer newer than the stored rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framemill.operators.contents import with_content_hash
from framemill.operators.versions import newer_than, newest_per_path, with_bytes
from framemill.sinks.tables import Table
from framemill.storage.scratch import scratch_scope


def file_table(spark: SparkSession, location: str) -> Table:
    """Return a merge target table keyed by file path."""
    return Table(spark, location, key="path")


def quarantine_table(table: Table) -> Table:
    """Return the table of notifications rejected by merges into `table`, each with a `reason`."""
    return Table(table.spark, f"{table.location}/_set_aside", key="arrival_id")


def merge_catalog(catalog: Table, notices: DataFrame) -> DataFrame:
    """Upsert notifications into a file catalog and return it with each row's merge `action`.

    The action is 'inserted', 'updated' or 'unchanged'.
    """
    existing_df = catalog.read()
    latest_df = newest_per_path(
        _quarantine_invalid(catalog, notices, _missing_field_reason())
    )
    changes_df = catalog.upsert(
        newer_than(latest_df, existing_df).select(*existing_df.columns)
    )
    return _with_actions(existing_df, changes_df, F.lit("updated"))


@scratch_scope()
def merge_images(images: Table, notices: DataFrame) -> DataFrame:
    """Upsert image `content` and `content_hash`, and return the table without `content`.

    Each row's merge `action` is 'inserted', 'replaced', 'unchanged', or 'touched' if the file was
    rewritten with identical content.
    """
    existing_df = images.read()
    reason = _missing_field_reason().when(
        F.zeroifnull(F.octet_length("content")) == 0, "no content"
    )
    valid_df = _quarantine_invalid(images, notices, reason)
    updates_df = with_bytes(
        newer_than(newest_per_path(valid_df), existing_df), valid_df
    )
    changes_df = images.upsert(
        with_content_hash(updates_df).select(*existing_df.columns)
    )
    same_content = F.col("old.content_hash") == F.col("new.content_hash")
    update_action = F.when(same_content, "touched").otherwise("replaced")
    return _with_actions(
        existing_df.drop("content"), changes_df.drop("content"), update_action
    )


def _missing_field_reason() -> Column:
    return F.when(F.isnull("path"), "no path").when(
        F.isnull("modificationTime"), "no time"
    )


def _quarantine_invalid(table: Table, notices: DataFrame, reason: Column) -> DataFrame:
    """Quarantine notifications with a non-null `reason` and return the valid ones."""
    quarantine_table(table).upsert(
        notices.withColumn("reason", reason).filter(reason.isNotNull())
    )
    return notices.filter(reason.isNull())


def _with_actions(
    existing_df: DataFrame, changes_df: DataFrame, update_action: Column
) -> DataFrame:
    values = F.struct(*existing_df.drop("path").columns)
    old_df = existing_df.select("path", values.alias("old"))
    new_df = changes_df.select("path", values.alias("new"))
    action = F.when(F.isnull("new"), "unchanged").when(F.isnull("old"), "inserted")
    return (
        old_df.join(new_df, "path", "full")
        .withColumns(
            {
                "current": F.coalesce("new", "old"),
                "action": action.otherwise(update_action),
            }
        )
        .select("path", "current.*", "action")
    )
