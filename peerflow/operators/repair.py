"""Misspelt states and references in raw deliveries, set right where only one correction is possible.

Only texts that break a rule are touched: references that name no peer or task, and
states that aren't one of the three.  Distinct broken texts are matched once, then
the rows that hold them look their correction up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerflow.schema import FAILURE, KEYS, REFERENCES, START, SUCCESS
from peerflow.session import checkpointed
from peerflow.tables import Tables

STATE = "state"
MOST_SENT = 1 << 20  # corrections that are sent to all tasks: two short texts each
# Every column that is repaired, as (table, column, what it names).
REPAIRED = (
    *((table, column, parent) for table, column, parent, _ in REFERENCES if parent in ("peers", "tasks")),
    ("p2p", "state", STATE), ("verter", "state", STATE),
)


def plain_form(text: Column) -> Column:
    """A text in lower case without white space around it."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+\z", ""))


def shortened(text: Column) -> Column:
    """The text, and the text without each one of its characters.

    Two texts that are one added, missing or different character apart share one of these.
    """
    without = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, without).otherwise(F.array())))


def corrections(broken: DataFrame, candidates: DataFrame, one_off: bool) -> DataFrame:
    """``(old_value, new_value)`` for the distinct texts of ``broken`` that one candidate alone can be meant by.

    A candidate fits if both have the same plain form.  Where none does and ``one_off``
    is set, candidates fit whose plain form is one character off.
    """
    values = broken.select(F.col("value").alias("old_value"), plain_form(F.col("value")).alias("form"))
    forms = candidates.select(F.col("value").alias("new_value"), plain_form(F.col("value")).alias("new_form"))
    only = [F.min("new_value").alias("new_value"), F.count("*").alias("fitting")]
    alike = values.join(forms.groupBy("new_form").agg(*only), F.col("form") == F.col("new_form"), "left")
    found = alike.where("fitting = 1").select("old_value", "new_value")
    if one_off:
        rest = alike.where("fitting is null").select("old_value", "form", F.explode(shortened(F.col("form"))).alias("piece"))
        pieces = forms.withColumn("piece", F.explode(shortened(F.col("new_form"))))
        near = rest.join(pieces, "piece").where(F.levenshtein("form", "new_form") == 1).select("old_value", "new_value").distinct()
        found = found.union(near.groupBy("old_value").agg(*only).where("fitting = 1").select("old_value", "new_value"))
    return found


def sent_if_few(found: DataFrame) -> DataFrame:
    """Stored corrections, to be sent to all tasks that look them up; more than ``MOST_SENT`` are shuffled with the rows."""
    return F.broadcast(found) if found.limit(MOST_SENT + 1).count() <= MOST_SENT else found


def all_corrections(t: Tables) -> dict[str, DataFrame]:
    """The corrections of peers' names, of task titles and of states, each stored."""
    states = t.peers.sparkSession.createDataFrame([(START,), (SUCCESS,), (FAILURE,)], "value string")
    candidates = {
        "peers": t.peers.select(F.col("nickname").alias("value")).where("value is not null").distinct(),
        "tasks": t.tasks.select(F.col("title").alias("value")).where("value is not null").distinct(),
        STATE: states,
    }
    found = {}
    for kind, right in candidates.items():
        texts = [t.get(table).select(F.col(column).alias("value")).where("value is not null").distinct() for table, column, named in REPAIRED if named == kind]
        broken = reduce(DataFrame.union, texts).distinct().join(right, "value", "left_anti")
        found[kind] = sent_if_few(checkpointed(corrections(broken, right, one_off=kind != "peers")))
    return found


def repaired(t: Tables, found: dict[str, DataFrame]) -> Tables:
    """The tables with every correction made; all other values, nulls and repeated rows stay."""
    frames = dict(t.items())
    for table, column, kind in REPAIRED:
        rows = frames[table]
        fixed = rows.join(found[kind], rows[column] == F.col("old_value"), "left").withColumn(column, F.coalesce("new_value", column))
        frames[table] = fixed.select(*rows.columns)
    return Tables(**frames)


def replaced_values(t: Tables, found: dict[str, DataFrame]) -> DataFrame:
    """One row per corrected value: ``(table_name, column_name, key, old_value, new_value)``; copies of a row count once."""
    parts = [
        t.get(table).select(F.col(KEYS[table]).cast("string").alias("key"), F.col(column).alias("old_value")).join(found[kind], "old_value")
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "key", "old_value", "new_value")
        for table, column, kind in REPAIRED
    ]
    return reduce(DataFrame.union, parts).distinct()
