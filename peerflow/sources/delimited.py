"""Delimited text (CSV-style) reading and writing of the school's tables.

Format, both ways: a header row; columns bind by position; double-quote
quoting with doubled quotes inside; an unquoted empty field is NULL and a
quoted empty field is the empty string; blanks and Unicode are kept; dates
are ``yyyy-MM-dd`` and times ``HH:mm:ss`` with a fraction only when not a
whole second.  A "file" may be one file or a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerflow.functions import time_text, time_us_from_text
from peerflow.schema import SCHEMAS, TIME_COLUMNS

# Spark turns a field equal to ``nullValue`` into NULL, and by default both
# an unquoted empty field and a quoted "" equal it.  A sentinel that never
# occurs in the data keeps "" as the empty string while the parser still
# reports an unquoted empty field as NULL.
NULL_SENTINEL = "\u0000"

_QUOTING = {"quote": '"', "escape": '"'}


def text_schema(table: str) -> T.StructType:
    """The table's schema with time-of-day columns read as text."""
    times = TIME_COLUMNS.get(table, ())
    return T.StructType(
        [T.StructField(f.name, T.StringType() if f.name in times else f.dataType, True) for f in SCHEMAS[table].fields]
    )


def read_delimited_raw(spark: SparkSession, path: str, table: str, delimiter: str, multi_line: bool | None = None) -> DataFrame:
    """Rows as written, with time columns still text.

    Malformed rows, dates or numbers fail the read.  A file with
    line breaks inside quotes (``multi_line``) must be read by one task; others
    are split.  Unless told, a first pass looks for lines that leave a quote open.
    """
    if len(delimiter) != 1:
        raise ValueError("the delimiter must be one character")
    if multi_line is None:
        quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
        multi_line = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    return spark.read.csv(
        path,
        schema=text_schema(table),
        sep=delimiter,
        header=True,
        enforceSchema=True,
        nullValue=NULL_SENTINEL,
        emptyValue="",
        mode="FAILFAST",
        multiLine=multi_line,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        dateFormat="yyyy-MM-dd",
        **_QUOTING,
    )


def bad_times(raw: DataFrame, table: str) -> DataFrame:
    """Raw rows with a time that is filled but not ``HH:mm:ss[.ffffff]``."""
    cond = F.lit(False)
    for c in TIME_COLUMNS.get(table, ()):
        cond = cond | (F.col(c).isNotNull() & time_us_from_text(F.col(c)).isNull())
    return raw.where(cond)


def typed(raw: DataFrame, table: str) -> DataFrame:
    """Convert time text to microseconds since midnight."""
    times = TIME_COLUMNS.get(table, ())
    return raw.select(*[time_us_from_text(F.col(c)).alias(c) if c in times else F.col(c) for c in raw.columns])


def read_delimited(spark: SparkSession, path: str, table: str, delimiter: str, multi_line: bool | None = None) -> DataFrame:
    """Rows with the declared schema (no rules applied)."""
    return typed(read_delimited_raw(spark, path, table, delimiter, multi_line), table)


def write_delimited(df: DataFrame, path: str, table: str, delimiter: str) -> None:
    """Write every row, in any order, as delimited text with a header; ``path`` must not exist."""
    if len(delimiter) != 1:
        raise ValueError("the delimiter must be one character")
    times = TIME_COLUMNS.get(table, ())
    out = df.select(*[time_text(F.col(c)).alias(c) if c in times else F.col(c) for c in SCHEMAS[table].fieldNames()])
    out.write.mode("errorifexists").csv(
        path,
        sep=delimiter,
        header=True,
        nullValue="",
        emptyValue='""',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        dateFormat="yyyy-MM-dd",
        **_QUOTING,
    )
