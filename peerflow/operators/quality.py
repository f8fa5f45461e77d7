"""Constraint checks as data-quality jobs.

Every check returns violations ``(table_name, rule, column_name, key)``
where ``key`` is the offending row's own key as text (nickname, title or
decimal id).  Nothing is raised: all rules are evaluated and all
violations reported, so a load can decide on the whole picture.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerflow.schema import KEYS, LENGTH_LIMITS, NULLABLE, REFERENCES, SCHEMAS, STATES, TABLE_NAMES
from peerflow.tables import Tables


def _key_text(table: str):
    return F.col(KEYS[table]).cast("string").alias("key")


def _violations(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), "key"
    )


def _union(frames: list[DataFrame], t: Tables) -> DataFrame:
    return reduce(DataFrame.unionByName, frames) if frames else _empty(t)


def _finding(rule: str, column: str, when: Column) -> Column:
    return F.when(when, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))


def row_findings(table: str) -> list[Column]:
    """What each row-level rule of ``table`` finds in a row: a struct of ``rule`` and ``column_name``, or NULL."""
    found = [_finding("not_null", f.name, F.col(f.name).isNull()) for f in SCHEMAS[table].fields if f.name not in NULLABLE.get(table, ())]
    if table in ("p2p", "verter"):
        found.append(_finding("status", "state", F.col("state").isNotNull() & ~F.col("state").isin(*STATES)))
    if table == "time_tracking":
        found.append(_finding("visit_state", "state", F.col("state").isNotNull() & ~F.col("state").isin(1, 2)))
    found += [_finding("length", column, F.length(column) > limit) for tbl, column, limit in LENGTH_LIMITS if tbl == table]
    return found


def _broken_references(t: Tables, tables: tuple[str, ...], parents: Tables | None = None) -> DataFrame:
    """References of ``tables`` that name no parent row in ``parents`` (``t`` itself by default).

    Each reference is an anti join on its own type, reading two columns of the child
    and the parent's key.  Spark sends small parents to all tasks and splits popular
    values of large ones.
    """
    frames = []
    for child, column, parent, parent_key in REFERENCES:
        if child in tables:
            held = t.get(child).select(_key_text(child), F.col(column).alias("ref")).where(F.col("ref").isNotNull())
            orphans = held.join((parents or t).get(parent).select(F.col(parent_key).alias("ref")), "ref", "left_anti")
            frames.append(_violations(orphans, child, "foreign_key", column))
    return _union(frames, t)


def _row_rules(t: Tables, table: str) -> DataFrame:
    """Row-level violations of ``table`` in one pass: each row yields its findings, which are exploded."""
    found = F.explode(F.array_compact(F.array(*row_findings(table)))).alias("v")
    return t.get(table).select(_key_text(table), found).select(F.lit(table).alias("table_name"), "v.rule", "v.column_name", "key")


def row_rule_violations(t: Tables, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Row-level violations of every listed table, de-duplicated."""
    return _union([_row_rules(t, table) for table in tables], t).distinct()


def validate_not_null(t: Tables, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Every NULL in a required column; one pass per table."""
    return row_rule_violations(t, tables).where(F.col("rule") == "not_null")


def validate_primary_keys(t: Tables, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Key values held by two or more rows of their table (NULL keys aside)."""
    frames = []
    for table in tables:
        key = KEYS[table]
        dup = (
            t.get(table).where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
        )
        frames.append(_violations(dup.select(_key_text(table)), table, "primary_key", key))
    return _union(frames, t)


def validate_foreign_keys(t: Tables, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Rows whose non-NULL reference names no parent row.

    One anti join for each reference.
    """
    return _broken_references(t, tables).distinct()


def validate_status(t: Tables, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Review and test rows whose state is not exactly Start, Success or Failure."""
    return row_rule_violations(t, tuple(n for n in tables if n in ("p2p", "verter"))).where(F.col("rule") == "status")


def validate_visit_state(t: Tables, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Gate-log rows whose state is neither 1 nor 2 (NULL passes)."""
    return row_rule_violations(t, tuple(n for n in tables if n == "time_tracking")).where(F.col("rule") == "visit_state")


def validate_lengths(t: Tables, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Nicknames over 30 and titles over 50 characters."""
    limited = {tbl for tbl, _, _ in LENGTH_LIMITS}
    return row_rule_violations(t, tuple(n for n in tables if n in limited)).where(F.col("rule") == "length")


def validate_all(t: Tables, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """All constraint violations of the tables in one report.

    Row-level rules take one scan per table, each reference is one anti join, and
    key uniqueness is one aggregation per table.
    """
    parts = [*(_row_rules(t, table) for table in tables), _broken_references(t, tables), validate_primary_keys(t, tables)]
    return _union(parts, t).distinct()


def validate_added(stored: Tables, added: dict[str, DataFrame]) -> DataFrame:
    """What :func:`validate_all` finds once ``added`` rows join ``stored`` tables that break no rule themselves.

    Rows that are only added to can't break a stored row.  So new rows alone are checked; of
    the stored ones only the keys are read, to look up parents and keys that are taken.
    """
    new = stored.with_tables(**added)
    merged = stored.with_tables(**{table: stored.get(table).unionByName(rows) for table, rows in added.items()})
    keys = {table: merged.get(table).select(KEYS[table]).join(rows.select(KEYS[table]).distinct(), KEYS[table], "left_semi") for table, rows in added.items()}
    tables = tuple(added)
    parts = [*(_row_rules(new, table) for table in tables), _broken_references(new, tables, merged), validate_primary_keys(stored.with_tables(**keys), tables)]
    return _union(parts, stored).distinct()


def _empty(t: Tables) -> DataFrame:
    return t.peers.sparkSession.createDataFrame([], "table_name string, rule string, column_name string, key string")
