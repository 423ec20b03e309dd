"""Content hash used to identify file contents across tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_hash(content: Column | str) -> Column:
    """Return the lowercase hex SHA-512 digest of `content`, or null if it is null."""
    # This form tells the optimizer that the hash is null only when the content is null, so null
    # checks on the result can be evaluated without computing the hash.
    return F.when(F.isnull(content), None).otherwise(
        F.coalesce(F.sha2(content, 512), F.lit(""))
    )
