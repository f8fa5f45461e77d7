"""A small made-up school whose reports can be worked out by hand."""

from __future__ import annotations

import datetime as dt

from peerflow.schema import SCHEMAS
from peerflow.tables import Tables

HOUR = 3600 * 1_000_000


def day(month: int, number: int) -> dt.date:
    return dt.date(2024, month, number)


ROWS = {
    "peers": [
        ("ada", dt.date(1999, 3, 8)), ("bo", dt.date(2000, 11, 20)), ("cy", dt.date(1998, 4, 2)),
        ("dee", dt.date(2001, 7, 15)), ("eli", dt.date(1997, 1, 30)),
    ],
    "tasks": [
        ("C1_hello", None, 100), ("C2_pipes", "C1_hello", 200), ("C3_sockets", "C2_pipes", 300),
        ("SQL1_views", "C1_hello", 150), ("DO1_disks", "SQL1_views", 120),
    ],
    # 6 waits for its result, 9 was never reviewed
    "checks": [
        (1, "ada", "C1_hello", day(3, 8)), (2, "bo", "C1_hello", day(3, 8)), (3, "bo", "C1_hello", day(3, 9)),
        (4, "bo", "C1_hello", day(3, 11)), (5, "ada", "C2_pipes", day(3, 11)), (6, "ada", "C3_sockets", day(3, 12)),
        (7, "cy", "SQL1_views", day(4, 2)), (8, "cy", "DO1_disks", day(4, 2)), (9, "dee", "C1_hello", day(3, 11)),
        (10, "ada", "C3_sockets", day(3, 15)),
    ],
    "p2p": [
        (1, 1, "bo", "Start", 9 * HOUR), (2, 1, "bo", "Success", 10 * HOUR),
        (3, 2, "cy", "Start", 9 * HOUR), (4, 2, "cy", "Failure", 10 * HOUR),
        (5, 3, "ada", "Start", 10 * HOUR), (6, 3, "ada", "Success", 11 * HOUR),
        (7, 4, "ada", "Start", 11 * HOUR), (8, 4, "ada", "Success", 12 * HOUR),
        (9, 5, "dee", "Start", 12 * HOUR), (10, 5, "dee", "Success", 13 * HOUR),
        (11, 6, "dee", "Start", 8 * HOUR),
        (12, 7, "ada", "Start", 14 * HOUR), (13, 7, "ada", "Success", 15 * HOUR),
        (14, 8, "bo", "Start", 15 * HOUR), (15, 8, "bo", "Failure", 16 * HOUR),
        (16, 10, "cy", "Start", 8 * HOUR), (17, 10, "cy", "Success", 9 * HOUR),
    ],
    "verter": [
        (1, 1, "Start", 10 * HOUR), (2, 1, "Success", 10 * HOUR), (3, 3, "Start", 11 * HOUR), (4, 3, "Failure", 11 * HOUR),
        (5, 4, "Start", 12 * HOUR), (6, 4, "Success", 12 * HOUR), (7, 5, "Start", 13 * HOUR), (8, 5, "Success", 13 * HOUR),
        (9, 10, "Start", 9 * HOUR), (10, 10, "Success", 9 * HOUR),
    ],
    # the award for check 8 is a mistake: the check failed
    "xp": [(1, 1, 80), (2, 4, 100), (3, 5, 150), (4, 7, 150), (5, 8, 60), (6, 10, 300)],
    "transferred_points": [
        (1, "bo", "ada", 1), (2, "cy", "bo", 1), (3, "ada", "bo", 2), (4, "dee", "ada", 2), (5, "ada", "cy", 1),
        (6, "bo", "cy", 1), (7, "cy", "ada", 1),
    ],
    "friends": [(1, "ada", "bo"), (2, "bo", "ada"), (3, "ada", "cy")],
    "recommendations": [(1, "ada", "dee"), (2, "bo", "dee"), (3, "bo", "cy"), (4, "cy", "bo")],
    "time_tracking": [
        (1, "ada", day(3, 8), 8 * HOUR, 1), (2, "ada", day(3, 8), 10 * HOUR, 2), (3, "bo", day(3, 8), 9 * HOUR, 1),
        (4, "cy", day(3, 8), 6 * HOUR, 1), (5, "cy", day(3, 8), 7 * HOUR, 2), (6, "cy", day(3, 8), 8 * HOUR, 1),
        (7, "cy", day(3, 8), 12 * HOUR, 2),
    ],
}


def school(spark, **more: list[tuple]) -> Tables:
    """The school's tables; ``more`` adds rows to some of them."""
    return Tables(**{n: spark.createDataFrame(rows + more.get(n, []), SCHEMAS[n]) for n, rows in ROWS.items()})
