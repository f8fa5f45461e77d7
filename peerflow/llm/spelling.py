"""Groups of spelling variants: words one letter apart, the rarer ones under the more frequent.

All beginnings of the words form a trie, and so do all endings read backwards.
With their nodes numbered, a word is a pair of numbers at each place where it can
be cut, and a word without one of its letters is such a pair too.  Two words are
one letter apart exactly if they share a pair that leaves out a letter of at
least one of them, so equal pairs of integers find all neighbours and nothing else.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerflow.llm.shared import checkpointed

WORD = "[A-Za-zÀ-ÿ]"
SMALL, CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_occurrences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 1) -> DataFrame:
    """Every run of Latin letters in the texts as a row ``(id_col, word)``, with A to Z in small letters.

    Runs of fewer than ``shortest`` letters are left out.  Null texts have no words.
    """
    runs = F.regexp_extract_all(F.translate(text_col, CAPITAL, SMALL), F.lit(f"{WORD}{{{shortest},}}"), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("word"))


def numbered(parts: DataFrame, name: str) -> DataFrame:
    """The distinct values of column ``name``, each with a number of its own."""
    return checkpointed(parts.select(name).distinct().withColumn(f"{name}_node", F.monotonically_increasing_id()))


def cuts(words: DataFrame) -> DataFrame:
    """Every word at every place, cut in two there and with the letter after it left out.

    ``skipped`` tells the two apart.  Of equal letters in a row, only leaving out the last
    counts as ``shorter``, so that a word has one way to each word without a letter.
    """
    word, at = F.col("word"), F.col("at")
    letter = lambda place: F.substr(word, place, F.lit(1))
    places = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    whole = places.select("word", "n", F.left(word, at).alias("head"), F.substr(word, at + 1).alias("tail"), F.lit(False).alias("skipped"), F.lit(False).alias("shorter"))
    without = places.where(at < F.length(word)).select(
        "word", "n", F.left(word, at).alias("head"), F.substr(word, at + 2).alias("tail"), F.lit(True).alias("skipped"),
        (letter(at + 1) != letter(at + 2)).alias("shorter"),
    )
    return whole.union(without)


def neighbours(words: DataFrame) -> DataFrame:
    """For each word of ``words`` that has any: how many others are one letter apart, ``n_near``, and the most frequent, ``best``.

    A group of equal pairs holds at most one word for each letter of the alphabet
    and one without a letter there, so it is gathered whole.
    """
    parts = cuts(words)
    pairs = parts.join(numbered(parts, "head"), "head").join(numbered(parts, "tail"), "tail")
    member = F.struct((-F.col("n")).alias("order"), "word", "skipped", "shorter")
    groups = pairs.groupBy("head_node", "tail_node").agg(F.collect_list(member).alias("group")).where(F.size("group") > 1)

    def near(other: Column) -> Column:
        replaced = other["skipped"] & F.col("one.skipped")
        return (other["word"] != F.col("one.word")) & (replaced | other["shorter"] & ~F.col("one.skipped") | F.col("one.shorter") & ~other["skipped"])

    found = groups.select("group", F.explode("group").alias("one")).select("one.word", F.filter("group", near).alias("near")).where(F.size("near") > 0)
    best = F.array_min(F.transform("near", lambda o: F.struct(o["order"].alias("order"), o["word"].alias("word"))))
    return found.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(best).alias("best"))


def last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """``(word, root)`` for each ``(word, form)``: where following up to ``steps`` forms ends.

    Each round doubles the distance covered.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def spelling_variants(occurrences: DataFrame, shortest: int = 6, fewest: int = 5, times: int = 5) -> DataFrame:
    """Group the words of ``occurrences`` (one row each, column ``word``) by spelling.

    Words of at least ``shortest`` letters that occur ``fewest`` times or more take
    part.  Two are near if exactly one inserted, deleted or replaced letter
    separates them.  A word's form is its most frequent near word (of several,
    the first in code-point order), if that is at least ``times`` as frequent.

    Returns one row per word: ``word``, ``form`` (null if none), ``root`` (the end of the
    chain of forms), ``n``, ``n_near`` and ``form_n``.  Null words don't count, and an
    empty table gives an empty result.
    """
    counted = occurrences.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    words = checkpointed(counted.where(F.col("n") >= fewest))
    frequent = -F.col("best.order") >= times * F.col("n")
    known = checkpointed(words.join(neighbours(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, -F.col("best.order")).alias("form_n"),
    ))
    most = words.agg(F.max("n")).first()[0] or 1
    roots = last_forms(known.where(F.col("form").isNotNull()), steps=1 + int(math.log(most, times)))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
