"""A key that ties results back to document rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit key of a document's id and whole text.

    Ids alone may repeat or be null. Rows equal in both columns share the key
    and therefore their result.
    """
    return F.xxhash64(F.col(id_col), F.col(text_col))
