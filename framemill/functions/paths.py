"""Column expressions for file paths.

Paths are treated as literal strings. They are not URL-decoded, trimmed, case-folded or
Unicode-normalised, because storage systems treat each variant as a different file.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from framemill.settings import MOUNTS


def to_local_path(path: Column | str, mounts: Mapping[str, str] = MOUNTS) -> Column:
    """Convert a storage URI to its local mount path, leaving other paths unchanged."""
    return _replace_prefix(path, mounts)


def to_uri(path: Column | str, mounts: Mapping[str, str] = MOUNTS) -> Column:
    """Convert a local mount path to its storage URI, leaving other paths unchanged."""
    return _replace_prefix(path, {mount: prefix for prefix, mount in mounts.items()})


def mount_path(path: Column | str) -> Column:
    """Prepend a slash and remove all colons, for tools that interpret `x:` as a protocol."""
    return F.concat(F.lit("/"), remove_colons(path))


def remove_colons(text: Column | str) -> Column:
    return F.replace(text, F.lit(":"), F.lit(""))


def file_name(path: Column | str) -> Column:
    """Return the part after the last slash, or the whole path if it has no slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the path up to and including its last slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)))


def extension(path: Column | str) -> Column:
    """Return the final extension including its dot, or '' if the file name has no dot."""
    name = file_name(path)
    suffix = F.concat(F.lit("."), F.substring_index(name, ".", -1))
    return F.when(name.contains("."), suffix).when(name.isNotNull(), "")


def stem(path: Column | str) -> Column:
    """Return the file name with its final extension and all colons removed."""
    name = file_name(path)
    return remove_colons(F.left(name, F.length(name) - F.length(extension(path))))


def relative_path(path: Column | str, folder: str) -> Column:
    """Return the path relative to `folder`, or null if it is outside that folder."""
    prefix = ensure_trailing_slash(folder)
    return F.when(F.startswith(path, F.lit(prefix)), _strip_prefix(path, prefix))


def has_extension(path: Column | str, *extensions: str) -> Column:
    """Check whether the path ends with any of `extensions` (case-sensitive)."""
    return reduce(or_, (F.endswith(path, F.lit(suffix)) for suffix in extensions))


def is_hidden(path: Column | str) -> Column:
    """Check whether the name of the file or any parent folder starts with `_` or `.`."""
    return F.contains(path, F.lit("/_")) | F.contains(path, F.lit("/."))


def is_under_folder(path: Column | str, folder: str) -> Column:
    return F.startswith(path, F.lit(ensure_trailing_slash(folder)))


def is_direct_child(path: Column | str, folder: str) -> Column:
    return is_under_folder(path, folder) & ~_strip_prefix(
        path, ensure_trailing_slash(folder)
    ).contains("/")


def ensure_trailing_slash(folder: str) -> str:
    """Append a trailing slash to `folder` if it is missing."""
    return folder if folder.endswith("/") else folder + "/"


def _strip_prefix(path: Column | str, prefix: str) -> Column:
    return F.substr(path, F.lit(len(prefix) + 1))


def _replace_prefix(path: Column | str, prefix_map: Mapping[str, str]) -> Column:
    result = F.col(path) if isinstance(path, str) else path
    for old_prefix, new_prefix in prefix_map.items():
        replacement = F.concat(F.lit(new_prefix), _strip_prefix(path, old_prefix))
        result = F.when(F.startswith(path, F.lit(old_prefix)), replacement).otherwise(
            result
        )
    return result
