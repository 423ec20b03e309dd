"""Register a directory of batches as an external partitioned table in the Spark catalog."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from framemill.storage.locations import qualify_location


def register_table(
    spark: SparkSession,
    name: str,
    comment: str,
    schema: StructType,
    folder: str,
    format: str,
    batches: Sequence[int],
) -> None:
    """Register `folder` as the external table `name`, adding `batches` as partitions.

    An existing table is replaced only if it points to a sibling directory, which holds an earlier
    version of the same table. Dropping an external table does not delete its files.
    """
    current_dir = (
        _external_table_location(spark, name)
        if spark.catalog.tableExists(name)
        else None
    )
    if current_dir != folder:
        if current_dir is not None:
            if posixpath.dirname(current_dir) != posixpath.dirname(folder):
                raise ValueError(
                    f"{name} already names another table than the one at {folder}"
                )
            spark.sql(f"DROP TABLE {name}")
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}, batch int) USING {format}"
            " PARTITIONED BY (batch) COMMENT :comment LOCATION :folder",
            {"comment": comment, "folder": folder},
        )
    existing_partitions = {
        row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    if missing_partitions := sorted(
        {f"batch={batch}" for batch in batches} - existing_partitions
    ):
        partition_specs = " ".join(
            f"PARTITION ({partition})" for partition in missing_partitions
        )
        spark.sql(f"ALTER TABLE {name} ADD {partition_specs}")


def table_details(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as its `Type`, `Provider` and `Location`."""
    return {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }


def _external_table_location(spark: SparkSession, name: str) -> str:
    """Return an external table's location, or an empty string for a managed table or view."""
    details = table_details(spark, name)
    return (
        qualify_location(spark, details["Location"])
        if details.get("Type") == "EXTERNAL"
        else ""
    )
