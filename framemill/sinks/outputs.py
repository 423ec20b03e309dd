"""Tables that record each video's processing result: its segments or frames, or its errors."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framemill.operators.balance import coalesce_if_tiny
from framemill.sinks.tables import Table

logger = logging.getLogger("framemill")


@dataclass(frozen=True)
class Outcome:
    """A job's outputs and errors, stored together in `log` by a single write.

    The log has at least one row per input video. Output rows are those with a non-null
    `output_column`.
    """

    log: DataFrame
    output_column: str

    @property
    def rows(self) -> DataFrame:
        """One row per successfully produced segment or frame."""
        is_output = F.col(self.output_column).isNotNull() & F.col("error").isNull()
        return self.log.filter(is_output).drop("error")

    @property
    def problems(self) -> DataFrame:
        """One row with an `error` per unreadable video or failed write."""
        return self.log.filter(F.col("error").isNotNull())

    @property
    def videos(self) -> DataFrame:
        """File metadata for all processed videos, including those that produced no output."""
        return self.log.select("path", "modificationTime", "length").distinct()


class OutputTable:
    """A table of segments or frames at `location` that also records processing errors.

    Outputs and errors share a single write, so videos are read once and the two stay consistent.
    Each write takes a job log, warns if it contains errors, and returns the stored log.

    If `retired_schema` is given, outputs removed by a write are recorded with those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        output_column: str,
        retired_schema: str | None = None,
    ):
        self.output_column = output_column
        self.table = _LogTable(spark, location, output_column, retired_schema)

    def read(self) -> DataFrame:
        """Return the current outputs."""
        return self.outcome().rows

    def outcome(self) -> Outcome:
        """Return the latest processing result for each video."""
        return Outcome(self.table.read(), self.output_column)

    def outdated(self) -> DataFrame:
        """Return retired outputs that the table no longer references."""
        retired = self.table.retired
        if not retired.exists():
            return retired.spark.range(0).to(retired.schema)
        stale_df = retired.read().join(self.read(), self.output_column, "left_anti")
        return stale_df.dropDuplicates([self.output_column]).to(retired.schema)

    def replace(self, log: DataFrame) -> Outcome:
        return Outcome(self.table.replace(log), self.output_column)

    def append(self, log: DataFrame, token: str | None = None) -> Outcome:
        return Outcome(self.table.append(log, token), self.output_column)

    def upsert(
        self, log: DataFrame, paths: DataFrame | None = None, token: str | None = None
    ) -> Outcome:
        """Upsert `log`, replacing all existing rows for its videos, or for `paths` if given."""
        return Outcome(self.table.upsert(log, token, paths), self.output_column)


class _LogTable(Table):
    def __init__(
        self,
        spark: SparkSession,
        location: str,
        output_column: str,
        retired_schema: str | None,
    ):
        super().__init__(spark, location, key="path")
        self.output_column = output_column
        self.retired = Table(spark, f"{location}/_retired", schema=retired_schema)

    def _report(self, written_df: DataFrame, token: str | None) -> None:
        if count := coalesce_if_tiny(written_df.select("error")).dropna().count():
            logger.warning(
                "%d videos or files failed; see the errors in %s", count, self.location
            )

    def _displace(self, replaced_df: DataFrame, added_df: DataFrame) -> None:
        if self.retired.schema:
            old, new = (
                Outcome(log, self.output_column).rows for log in (replaced_df, added_df)
            )
            stale_df = old.join(new, self.output_column, "left_anti")
            self.retired.append(stale_df.select(*self.retired.schema.names))
