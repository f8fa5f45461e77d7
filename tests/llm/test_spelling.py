"""Spelling variants against a search over all pairs of words; the words are made up."""

import random
from collections import Counter

import pytest

from peerflow.llm.spelling import spelling_variants, word_occurrences


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_all_pairs(words: list[str], shortest: int, fewest: int, times: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= shortest and n >= fewest}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("times", [2, 5])
def test_equals_a_search_over_all_pairs(spark, times):
    rng = random.Random(times)
    vocabulary = ["".join(rng.choices("abé", k=rng.randint(2, 6))) for _ in range(150)]
    words = [w for w in vocabulary for _ in range(int(rng.paretovariate(0.5)) % 3000)]
    occurrences = spark.createDataFrame([(w,) for w in words], "word string")
    got = spelling_variants(occurrences, shortest=3, fewest=2, times=times).collect()
    want = by_all_pairs(words, 3, 2, times)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(form and root != form for _, form, root, *_ in want)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ärger, ÉCOLE x2 Don't"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.word for r in word_occurrences(docs).collect()) == ["don", "t", "x", "Ärger", "École"]
    assert sorted(r.word for r in word_occurrences(docs, shortest=4).collect()) == ["Ärger", "École"]


def test_odd_tables(spark):
    rows = spark.createDataFrame([("single",)] * 5 + [(None,)] * 5, "word string")
    assert [tuple(r) for r in spelling_variants(rows).collect()] == [("single", None, "single", 5, 0, None)]
    assert spelling_variants(rows.limit(0)).collect() == []
