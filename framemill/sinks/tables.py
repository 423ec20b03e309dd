"""Crash-safe tables stored as plain directories in any Spark file format.

Spark's `overwrite` deletes the old data before the new data exists, and a retried `append` creates
duplicates. Data is therefore written to a staging directory and committed by rename::

    <location>/0000000002.orc/batch=0/    rows from the last full replace
    <location>/0000000002.orc/batch=1/    rows from the next write, and so on

The highest-numbered directory is the current table version, for the Spark catalog and any other
reader. A write that supersedes existing rows creates a new version; files are never modified or
deleted. Concurrent writers are not supported.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from framemill.operators.balance import can_broadcast, coalesce_if_tiny
from framemill.operators.skew import semi_join, anti_join
from framemill.sinks.catalog import register_table
from framemill.sinks.files import link_files
from framemill.sinks.parquet import parquet_options
from framemill.storage import locations
from framemill.storage.scratch import scratch_scope

DEFAULT_FORMAT = "parquet"

_FOLDER_NAME = re.compile(r"[0-9]{10}\.")


class Table:
    """A versioned table at `location` that upserts on the non-null column `key`.

    If `name` is set, the table is registered in the Spark catalog with `comment`. If `schema` is
    set, writes may omit columns but not add new ones. `format` applies when the table is replaced.

    Each write returns its rows as stored. A write with the same `token` as the previous write is
    skipped, which makes micro-batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: str | None = None,
        name: str | None = None,
        comment: str = "",
        schema: str | None = None,
        format: str | None = None,
    ):
        self.spark = spark
        self.location = locations.qualify_location(spark, location)
        self.key = key
        self.name = name
        self.comment = comment
        self.schema = schema and StructType.fromDDL(schema)
        self.format = format

    def exists(self) -> bool:
        return bool(self.folders())

    def folders(self) -> list[str]:
        """List version directories, oldest first. A retention job may purge all but the last."""
        names = locations.child_names(self.spark, self.location)
        return [
            f"{self.location}/{name}"
            for name in sorted(names)
            if _FOLDER_NAME.match(name)
        ]

    def folder(self) -> str:
        if not (folders := self.folders()):
            raise FileNotFoundError(f"no table has been written at {self.location}")
        return folders[-1]

    def stored_format(self) -> str:
        return self.folder().rpartition("/")[2].partition(".")[2]

    def batches(self) -> list[int]:
        names = (
            locations.child_names(self.spark, self.folder()) if self.exists() else []
        )
        return sorted(int(name[6:]) for name in names if name.startswith("batch="))

    def read(self, with_batch: bool = False) -> DataFrame:
        df = self._scan([self.folder()], self.schema)
        return df if with_batch else df.drop("batch")

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return rows matching `keys`. Only the key column is read from files with no match."""
        files = self._files_with(keys)
        df = self._scan(files, self.schema) if files else self.read().limit(0)
        return semi_join(df, keys, self.key).drop("batch")

    def replace(self, df: DataFrame, token: str | None = None) -> DataFrame:
        return self._write("replace", df, token)

    def append(self, df: DataFrame, token: str | None = None) -> DataFrame:
        return self._write("append", df, token)

    def upsert(
        self, df: DataFrame, token: str | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Insert `df`, replacing all existing rows that match its keys, or `keys` if given.

        Only files with a matching row are rewritten; the rest are linked into the new version.
        """
        if not self.key:
            raise ValueError(f"the table at {self.location} has no key to upsert on")
        return self._write("upsert", df, token, keys)

    def publish(self) -> None:
        """Register the table in the catalog if it has a name. Called on every write."""
        if self.name:
            storage_info = self.folder(), self.stored_format(), self.batches()
            schema = self.schema or self.read().schema
            register_table(self.spark, self.name, self.comment, schema, *storage_info)

    @scratch_scope()
    def _write(
        self, mode: str, df: DataFrame, token: str | None, keys: DataFrame | None = None
    ) -> DataFrame:
        schema = self.schema
        if not self._is_replay(token):
            schema = self._add_batch(mode, self._conform(df), token, keys)
        self.publish()
        written_df = self._scan([self._last_batch()], schema).drop("batch")
        self._report(written_df, token)
        return written_df

    def _is_replay(self, token: str | None) -> bool:
        if token is None or not self.exists():
            return False
        return locations.exists(self.spark, f"{self._last_batch()}/_token-{token}")

    def _last_batch(self) -> str:
        return f"{self.folder()}/batch={self.batches()[-1]}"

    def _add_batch(
        self, mode: str, df: DataFrame, token: str | None, keys: DataFrame | None
    ) -> StructType:
        batch_ids = self.batches()
        batch_id = batch_ids[-1] + 1 if batch_ids and mode != "replace" else 0
        stored_format = self.stored_format() if batch_ids else DEFAULT_FORMAT
        format = stored_format if batch_id else self.format or stored_format
        batch_dir, version_dir = (
            f"{self.location}/_drafts/{uuid.uuid4().hex}" for _ in range(2)
        )
        new_df = self._store(df, batch_dir, format)
        if token:
            locations.create_marker(self.spark, f"{batch_dir}/_token-{token}")

        if batch_ids and mode == "replace":
            self._displace(self.read(), new_df)
        elif batch_ids and mode == "upsert":
            self._carry_over(
                new_df, (new_df if keys is None else keys).select(self.key), version_dir
            )
        self._commit(batch_dir, batch_id, version_dir, format)
        return new_df.schema

    def _conform(self, df: DataFrame) -> DataFrame:
        if not self.schema:
            return df
        if extra_cols := set(df.columns) - set(self.schema.names):
            raise ValueError(
                f"the table at {self.location} has no columns {sorted(extra_cols)}"
            )
        return df.to(self.schema)

    def _store(self, df: DataFrame, batch_dir: str, format: str) -> DataFrame:
        df.write.save(batch_dir, format, **parquet_options(df))
        return self.spark.read.load(locations.escape_glob(batch_dir), format, df.schema)

    def _displace(self, replaced_df: DataFrame, new_df: DataFrame) -> None:
        """Pre-commit hook, called with the rows that a write is about to replace."""

    def _report(self, written_df: DataFrame, token: str | None) -> None:
        """Post-commit hook, called with the written rows. Called again on replay."""

    def _carry_over(self, new_df: DataFrame, keys: DataFrame, version_dir: str) -> None:
        """If any existing rows match `keys`, stage all unmatched rows in `version_dir`."""
        if files := self._files_with(keys):
            df = self._scan(files, self.schema, mergeSchema=True)
            replaced_df = semi_join(df, keys, self.key)
            self._displace(replaced_df.drop("batch"), new_df)
            unmatched_df = anti_join(
                df, keys if can_broadcast(keys) else replaced_df, self.key
            )
            writer = unmatched_df.write.partitionBy("batch")
            writer.save(version_dir, self.stored_format(), **parquet_options(df))
            unchanged_files = set(
                map(
                    _relative_data_path,
                    self._scan([self.folder()], df.schema).inputFiles(),
                )
            )
            unchanged_files -= set(map(_relative_data_path, files))
            link_files(self.spark, self.folder(), version_dir, sorted(unchanged_files))

    def _commit(
        self, batch_dir: str, batch_id: int, version_dir: str, format: str
    ) -> None:
        if batch_id and not locations.exists(self.spark, version_dir):
            locations.rename(self.spark, batch_dir, f"{self.folder()}/batch={batch_id}")
            return
        version = int(self.folder().rpartition("/")[2][:10]) + 1 if self.exists() else 0
        locations.rename(self.spark, batch_dir, f"{version_dir}/batch={batch_id}")
        locations.rename(
            self.spark, version_dir, f"{self.location}/{version:010d}.{format}"
        )

    def _files_with(self, keys: DataFrame) -> list[str]:
        folder = self.folder()
        file_keys = self.read(with_batch=True).select(
            self.key, "batch", "_metadata.file_name"
        )
        matches = semi_join(coalesce_if_tiny(file_keys), keys, self.key).drop(self.key)
        return [
            f"{folder}/batch={batch_id}/{name}"
            for batch_id, name in matches.distinct().collect()
        ]

    def _scan(
        self, paths: list[str], schema: StructType | None, **options: bool
    ) -> DataFrame:
        reader = self.spark.read.options(basePath=self.folder(), **options)
        return reader.load(
            list(map(locations.escape_glob, paths)), self.stored_format(), schema
        )


def _relative_data_path(file: str) -> str:
    """Return a data file's path relative to its version directory."""
    return "/".join(file.split("/")[-2:])
