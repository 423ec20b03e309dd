"""DuckDB expressions shared by the queries' reference SQL statements."""

IS_VISIBLE = "length IS DISTINCT FROM 0 AND NOT contains(path, '/_') AND NOT contains(path, '/.')"
IS_VIDEO = "(suffix(path, '.mp4') OR suffix(path, '.mov'))"
FILE_NAME = "string_split(path, '/')[-1]"
LOCAL_PATH = "regexp_replace(path, '^dbfs:/', '/dbfs/')"
IMAGE_URI = "regexp_replace(img_path, '^/dbfs/', 'dbfs:/')"
SEGMENT_PARTS = r"""regexp_extract(
    path, '(?s)^(.*)_([0-9]{1,9})s_to_([0-9]{1,9})s(\.mp4|\.mov)$',
    ['recording', 'start_s', 'end_s', 'extension'])"""


def utc_date(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))::DATE"
