"""Text clean-up expressions."""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every Unicode white space: tabs, line breaks and no-break spaces too.
WHITE_SPACE = r"(?U)\s+"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col: Column | str) -> Column:
    """Remove the space character U+0020 from both ends, nothing else.

    Tabs and no-break spaces are kept on purpose: they are part of the value
    as delivered, and folding them would merge names that the feed keeps apart.
    """
    return F.trim(_col(col))


def single_spaces(col: Column | str) -> Column:
    """White space of any kind and length as one space, none at the ends."""
    return F.trim(F.regexp_replace(_col(col), WHITE_SPACE, " "))


def plain_apostrophes(col: Column | str) -> Column:
    """The typographic apostrophe as the plain one."""
    return F.replace(_col(col), F.lit("’"), F.lit("'"))


@F.arrow_udf(T.StringType())
def composed(texts: pa.Array) -> pa.Array:
    """Text in composed Unicode form (NFC), for which Spark has no function.

    Whole Arrow batches at a time. Use it on distinct values where possible.
    """
    # Arrow's own utf8_normalize leaves text decomposed, whatever form is asked for.
    return pa.array([text and normalize("NFC", text) for text in texts.to_pylist()], pa.string())
