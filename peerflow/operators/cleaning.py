"""Split raw tables into rows that load together without error and rows set aside.

A row is set aside when it breaks a rule, or when a row it refers to is set
aside, however long the chain.  Tables follow each other in load order, so each
meets the kept rows of its parents.  Only tasks refer to their own table; there
the news of a lost parent travels twice as far in every round.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerflow.operators.quality import row_findings
from peerflow.schema import KEYS, REFERENCES, SCHEMAS, TABLE_NAMES
from peerflow.session import checkpointed, stored_rows
from peerflow.tables import Tables

RULES = "broken_rules"  # of a row set aside: texts like "length peer"; empty if only its parents are at fault


@dataclass(frozen=True)
class Split:
    """``kept`` loads into empty tables; ``quarantined`` has each table's other rows with ``broken_rules``."""

    kept: Tables
    quarantined: dict[str, DataFrame]


def _rule(finding: Column) -> Column:
    return F.concat_ws(" ", finding["rule"], finding["column_name"])


def _unkept_values(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """The values of ``column`` that no kept parent has, and whether some given parent does (``known``).

    ``parents`` has the key of every given parent and whether the row is kept.
    Values are made distinct first, so a popular parent is looked up once.
    """
    values = rows.select(column).where(F.col(column).isNotNull()).distinct()
    held = parents.toDF(column, "_kept").groupBy(column).agg(F.max("_kept").alias("_kept"))
    missing = values.join(held, column, "left").where(~F.coalesce("_kept", F.lit(False)))
    return missing.select(column, F.col("_kept").isNotNull().alias(f"_known_{column}"))


def _lost_descendants(tasks: DataFrame, lost: DataFrame) -> DataFrame:
    """Titles of ``tasks`` with a title of ``lost`` among their ancestors.

    A task knows its ancestors up to ``far``, which is twice as far away after
    each round.  Once a round finds no more titles, none is left to find; a loop
    of parents never ends, but finds nothing either.
    """
    flags = tasks.select("title", F.col("parent_task").alias("far")).join(lost.select(F.col("title").alias("far"), F.lit(True).alias("gone")), "far", "left")
    state = checkpointed(flags.select("title", "far", F.coalesce("gone", F.lit(False)).alias("gone")))
    known = -1
    while (count := state.where("gone").count()) != known:
        known = count
        ahead = state.select(F.col("title").alias("far"), F.col("far").alias("further"), F.col("gone").alias("gone_ahead"))
        joined = state.join(ahead, "far", "left")
        state = checkpointed(joined.select("title", F.col("further").alias("far"), (F.col("gone") | F.coalesce("gone_ahead", F.lit(False))).alias("gone")))
    return state.where("gone").select("title")


def _one_per_key(rows: DataFrame, key: str, sound: Column) -> DataFrame:
    """Mark all but the first of different sound rows that share a key."""
    others = [c for c in rows.columns if c not in (key, RULES, "_orphan")]
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("_sound"), *others))
    rules = F.when(F.col("_sound") & (F.col("_place") > 1), F.array(F.lit(f"primary_key {key}"))).otherwise(F.col(RULES))
    return rows.withColumn("_sound", sound).withColumn("_place", place).withColumn(RULES, rules).drop("_place", "_sound")


def split_deliveries(t: Tables) -> Split:
    """Keep the largest set of rows that break no rule together, and set the others aside.

    Rows repeated whole count once.  Of different rows with one key, the first
    in order of their columns stays.  Tasks that name each other as parents stay.
    """
    kept, quarantined, parents = {}, {}, {}
    sound = (F.size(RULES) == 0) & ~F.col("_orphan")
    for table in TABLE_NAMES:
        key, fields = KEYS[table], SCHEMAS[table].fieldNames()
        rows = t.get(table).select(*fields)
        no_rules = F.array().cast("array<string>")
        rules = [F.transform(F.array_compact(F.array(*row_findings(table))), _rule)]
        orphan = F.lit(False)
        known_columns = []
        for child, column, parent, _ in REFERENCES:
            if child == table:
                given = parents[parent] if parent in parents else rows.select(key, F.lit(True))
                rows = rows.join(_unkept_values(t.get(table), column, given), column, "left")
                known = F.col(f"_known_{column}")
                known_columns.append(known)
                rules.append(F.when(~known, F.array(F.lit(f"foreign_key {column}"))).otherwise(no_rules))
                orphan = orphan | F.coalesce(known, F.lit(False))
        # One shuffle by key serves to drop copies and to compare the rows of a key.
        spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.select(*fields, *known_columns).repartition(spread, key).distinct()
        marked = stored_rows(_one_per_key(rows.select(*fields, F.concat(*rules).alias(RULES), orphan.alias("_orphan")), key, sound))
        if any(child == parent == table for child, _, parent, _ in REFERENCES):
            lost = marked.select(key).where(F.col(key).isNotNull()).distinct().join(marked.where(sound).select(key), key, "left_anti")
            gone = _lost_descendants(marked.where(sound), lost)
            marked = marked.join(gone.withColumn("_gone", F.lit(True)), key, "left")
            marked = marked.withColumn("_orphan", F.col("_orphan") | (F.coalesce("_gone", F.lit(False)) & sound))
            marked = stored_rows(marked.select(*fields, RULES, "_orphan"))
        parents[table] = marked.select(key, sound)
        kept[table] = marked.where(sound).select(*fields)
        quarantined[table] = marked.where(~sound).select(*fields, RULES)
    return Split(Tables(**kept), quarantined)


def quarantine_report(quarantined: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, key, breaks_rule)`` of all rows set aside; false where only a parent is at fault."""
    rows = [
        frame.select(F.lit(table).alias("table_name"), F.col(KEYS[table]).cast("string").alias("key"), (F.size(RULES) > 0).alias("breaks_rule"))
        for table, frame in quarantined.items()
    ]
    return reduce(DataFrame.unionByName, rows)
