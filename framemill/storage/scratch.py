"""Intermediate results, written to the cluster's shared folder to survive executor loss."""

import contextlib
import functools
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from framemill.session import shared_folder
from framemill.storage.locations import escape_glob, hadoop_path, qualify_location

_cleanup: ContextVar[contextlib.ExitStack | None] = ContextVar("cleanup", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch location in the cluster's shared folder."""
    location = qualify_location(
        spark, f"{shared_folder(spark)}/framemill-{purpose}-{uuid.uuid4().hex}"
    )
    if cleanup := _cleanup.get():
        fs, path = hadoop_path(spark, location)
        cleanup.callback(fs.delete, path, True)
    return location


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Compute `rows` once into a scratch folder. This also gives Spark accurate size statistics."""
    spark = rows.sparkSession
    location = scratch_folder(spark, purpose)
    rows.write.parquet(location, compression=compression)
    return spark.read.schema(rows.schema).parquet(escape_glob(location))


@contextlib.contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """On exit, delete only the scratch folders created within this scope.

    Results needed after exit must be stored elsewhere. For that purpose, this yields a
    `materialize` bound to the enclosing context, whose folders outlive the scope.
    """
    outer_context = copy_context()
    with contextlib.ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield functools.partial(outer_context.run, materialize)
