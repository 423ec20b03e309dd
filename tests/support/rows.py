"""Helpers for converting small datasets between Python, Parquet files and Spark."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from framemill.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(hours=0.0):
    """Return the UTC timestamp `hours` after a fixed base date."""
    return datetime(2024, 3, 30, tzinfo=UTC) + timedelta(hours=hours)


def file_row(path, content=b"x", hours=0, **changes):
    length = 1 if content is None else len(content)
    row = {
        "path": path,
        "modificationTime": at(hours),
        "length": length,
        "content": content,
    }
    return row | changes


def notification_row(
    arrival_id, path, content=b"x", hours=0, arrival_hours=None, **changes
):
    arrival_fields = {
        "arrival_id": arrival_id,
        "arrived_at": at(hours if arrival_hours is None else arrival_hours),
    }
    return arrival_fields | file_row(path, content, hours, **changes)


def manifest_row(path, img_path, recorded=0, **changes):
    return file_row(path, img_path=img_path, recorded_at=at(recorded), **changes)


def arrow_table(table_name, rows):
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(n, _ARROW_TYPES[t]) for n, t in fields])
    )


def frame(spark, table_name, rows):
    """Create a DataFrame from `rows` using the schema of the store table `table_name`."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_store(folder, tables):
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(store, table_name):
    return pq.read_table(f"{store}/{table_name}.parquet").to_pylist()


def run_sql(store, statement):
    with duckdb.connect() as connection:
        for table_path in Path(store).glob("*.parquet"):
            if table_path.stem in statement:
                connection.register(table_path.stem, pq.read_table(table_path))
        return pa.table(connection.sql(statement))


def collect_dicts(df, *columns):
    """Collect a DataFrame's rows as dicts, with timestamps normalized to UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [
        {name: _to_hashable(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_multiset(rows, *columns):
    """Convert a DataFrame, or a list of dicts or tuples, to a multiset of tuples."""
    if not isinstance(rows, list):
        rows = collect_dicts(rows, *columns)
    tuples = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(tuple(map(_to_hashable, row)) for row in tuples)


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_folder(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def snapshot_files(folder):
    """Return the content and mtime of every file under `folder`, including hidden files."""
    file_paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {
        str(p.relative_to(folder)): (p.read_bytes(), p.stat().st_mtime_ns)
        for p in file_paths
    }


def _to_hashable(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return tuple(value) if isinstance(value, list) else value
