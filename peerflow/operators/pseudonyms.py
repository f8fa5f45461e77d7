"""Copies of the tables that can be shared outside the school: no real names or birthdays, but all joins still work."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerflow.schema import NICKNAME_LIMIT, REFERENCES
from peerflow.tables import Tables

# Every column that holds peers' names, as (table, column).
NAME_COLUMNS = (("peers", "nickname"), *((table, column) for table, column, parent, _ in REFERENCES if parent == "peers"))
BLOCK_BYTES = 64  # block size of SHA-256, to which HMAC pads its key


def pseudonym(name: Column, secret: str) -> Column:
    """A name's pseudonym: the first 120 bits of its HMAC-SHA256 under ``secret``, in hexadecimal.

    It depends on nothing but name and secret.  Without the secret it can't be
    recomputed, so trying out names doesn't reveal them.  Null stays null.
    """
    key = secret.encode()
    if len(key) > BLOCK_BYTES:
        raise ValueError(f"the secret may have at most {BLOCK_BYTES} bytes")
    padded = key.ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in padded)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(name, "UTF-8")), 256))
    return F.substring(F.sha2(F.concat(outer, digest), 256), 1, NICKNAME_LIMIT)


def pseudonymised(t: Tables, secret: str) -> Tables:
    """The tables with every peer's name replaced and every birthday moved to the first of its month."""
    frames = {}
    for table, rows in t.items():
        columns = {column: pseudonym(F.col(column), secret) for name, column in NAME_COLUMNS if name == table}
        frames[table] = rows.withColumns(columns) if columns else rows
    return t.with_tables(**frames | {"peers": frames["peers"].withColumn("birthday", F.trunc("birthday", "month"))})


def names_and_pseudonyms(t: Tables, secret: str) -> DataFrame:
    """Every distinct name in any table with its pseudonym.  Keep this list apart from the shared tables.

    Names are made distinct within each table first, so a hot name crosses the network once a task.
    """
    names = [t.get(table).select(F.col(column).alias("name")).where("name is not null").distinct() for table, column in NAME_COLUMNS]
    return reduce(DataFrame.union, names).distinct().withColumn("pseudonym", pseudonym(F.col("name"), secret))
