"""Extract components of `/`-separated paths without trimming or resolving them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column | str) -> Column:
    """Return the substring after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the substring before the last slash: `/` at the root, empty if there is no slash."""
    last_slash = F.length(path) - F.length(base_name(path))
    return F.when(last_slash == 1, "/").otherwise(F.left(path, last_slash - 1))
