"""Declared schemas of the school's tables and of the command inputs.

Times of day are ``time_us``: microseconds since midnight.  "Latest" in this
domain always means highest id.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR, LONG, INT, DATE = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "peers": _struct(("nickname", STR), ("birthday", DATE)),
    "tasks": _struct(("title", STR), ("parent_task", STR), ("max_xp", INT)),
    "checks": _struct(("id", LONG), ("peer", STR), ("task", STR), ("date", DATE)),
    "p2p": _struct(("id", LONG), ("check_id", LONG), ("checking_peer", STR), ("state", STR), ("time_us", LONG)),
    "verter": _struct(("id", LONG), ("check_id", LONG), ("state", STR), ("time_us", LONG)),
    "transferred_points": _struct(("id", LONG), ("checking_peer", STR), ("checked_peer", STR), ("points_amount", INT)),
    "friends": _struct(("id", LONG), ("peer1", STR), ("peer2", STR)),
    "recommendations": _struct(("id", LONG), ("peer", STR), ("recommended_peer", STR)),
    "xp": _struct(("id", LONG), ("check_id", LONG), ("xp_amount", INT)),
    "time_tracking": _struct(("id", LONG), ("peer", STR), ("date", DATE), ("time_us", LONG), ("state", INT)),
}

# Incoming commands, ordered by a unique positive ``seq``.
COMMAND_SCHEMAS: dict[str, T.StructType] = {
    "check_commands": _struct(
        ("seq", LONG), ("kind", STR), ("checked_peer", STR), ("checking_peer", STR),
        ("task", STR), ("state", STR), ("time_us", LONG),
    ),
    "xp_requests": _struct(("seq", LONG), ("check_id", LONG), ("xp_amount", INT)),
}

# The ten tables in load order: parents before children.
TABLE_NAMES: tuple[str, ...] = (
    "peers", "tasks", "checks", "p2p", "verter", "transferred_points",
    "friends", "recommendations", "xp", "time_tracking",
)

# Primary key column of each table.
KEYS: dict[str, str] = {name: "id" for name in TABLE_NAMES}
KEYS.update({"peers": "nickname", "tasks": "title"})

# Columns that may hold NULL; every other column is required.
NULLABLE: dict[str, frozenset[str]] = {
    "tasks": frozenset({"parent_task"}),
    "time_tracking": frozenset({"state"}),
}

# The schema's 14 references: (table, column) -> (parent table, parent key).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("tasks", "parent_task", "tasks", "title"),
    ("checks", "peer", "peers", "nickname"),
    ("checks", "task", "tasks", "title"),
    ("p2p", "check_id", "checks", "id"),
    ("p2p", "checking_peer", "peers", "nickname"),
    ("verter", "check_id", "checks", "id"),
    ("transferred_points", "checking_peer", "peers", "nickname"),
    ("transferred_points", "checked_peer", "peers", "nickname"),
    ("friends", "peer1", "peers", "nickname"),
    ("friends", "peer2", "peers", "nickname"),
    ("recommendations", "peer", "peers", "nickname"),
    ("recommendations", "recommended_peer", "peers", "nickname"),
    ("xp", "check_id", "checks", "id"),
    ("time_tracking", "peer", "peers", "nickname"),
)

# Longest allowed text, in characters: nicknames 30, task titles 50.
NICKNAME_LIMIT = 30
TITLE_LIMIT = 50
LENGTH_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("peers", "nickname", NICKNAME_LIMIT),
    ("tasks", "title", TITLE_LIMIT),
    ("tasks", "parent_task", TITLE_LIMIT),
    ("checks", "peer", NICKNAME_LIMIT),
    ("checks", "task", TITLE_LIMIT),
    ("p2p", "checking_peer", NICKNAME_LIMIT),
    ("transferred_points", "checking_peer", NICKNAME_LIMIT),
    ("transferred_points", "checked_peer", NICKNAME_LIMIT),
    ("friends", "peer1", NICKNAME_LIMIT),
    ("friends", "peer2", NICKNAME_LIMIT),
    ("recommendations", "peer", NICKNAME_LIMIT),
    ("recommendations", "recommended_peer", NICKNAME_LIMIT),
    ("time_tracking", "peer", NICKNAME_LIMIT),
)

# Review and test states, compared exactly.
START, SUCCESS, FAILURE = "Start", "Success", "Failure"
STATES: tuple[str, ...] = (START, SUCCESS, FAILURE)

# Gate-log states.
ENTERED, LEFT = 1, 2

# Columns holding a time of day in microseconds.
TIME_COLUMNS: dict[str, tuple[str, ...]] = {"p2p": ("time_us",), "verter": ("time_us",), "time_tracking": ("time_us",)}

# Tables whose rows that share an id are whole copies of one row.
ID_TABLES: tuple[str, ...] = ("checks", "p2p", "verter", "xp", "time_tracking")
