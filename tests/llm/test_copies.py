"""Exact copies, near copies and repeated passages against plain Python on small texts."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from peerflow.llm import exact_dedup, graph, near_dedup, passages

SCHEMA = "doc_id long, text string, keep_id string, n int"  # the last two clash with names that results have
WORD = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")


def sentence(rng, n):
    return " ".join("".join(rng.choices("aeioubdklmnprst", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, odd and repeated rows."""
    rng = random.Random(3)
    base = [sentence(rng, rng.choice([3, 40, 120, 300])) for _ in range(60)]
    rows = [(k, text) for k, text in enumerate(base)]
    rows += [(100 + k, base[k]) for k in range(0, 60, 3)]
    for k in range(1, 60, 4):
        words = base[k].split(" ")
        words[len(words) // 2] = "changed"
        rows.append((200 + k, " ".join(words).capitalize() + "!"))
    shared = sentence(rng, 70)
    rows += [(300 + k, f"{sentence(rng, 30)} {shared}. {sentence(rng, 40)}") for k in range(5)]
    rows += [(400, None), (401, ""), (402, "?! ..."), (403, "one two"), (404, "one two"), (405, "na " * 500), (None, base[0]), (7, base[7]), (406, "x" * 200_000)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "other", 1) for i, t in texts], SCHEMA)


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, text in texts:
        groups[text or ""].append(i)
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.keep_id, r.group_size) for r in exact_dedup.exact_copies(docs).collect())
    want = sorted((i if i is not None else -1, max(x for x in groups[t or ""] if x is not None), len(groups[t or ""])) for i, t in texts)
    assert got == want


def test_without_exact_copies_keeps_each_text_once(docs, texts):
    left = exact_dedup.without_exact_copies(docs)
    assert left.columns == docs.columns
    kept = [r.text or "" for r in left.collect()]
    assert sorted(kept) == sorted({t or "" for _, t in texts})


def test_fingerprints_survive_coding():
    rng = np.random.default_rng(1)
    for values in (np.array([5]), np.array([0, 0, 7]), np.sort(rng.integers(0, 1 << 48, 5000))):
        assert (exact_dedup.rice_decode(len(values), *exact_dedup.rice_encode(values)) == values).all()


def test_near_copies(docs, texts):
    sets = {}
    for i, text in texts:
        words = WORD.findall((text or "").lower())
        if i is not None and words:
            sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
    links = defaultdict(set)
    for a in sets:
        for b in sets:
            if a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a].add(b)
    group = {}
    for start in sorted(sets):
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in group:
                group[at] = start
                todo += links[at]
    for row in near_dedup.near_copies(docs).collect():
        assert row.n_links == len(links[row.doc_id]), row
        assert row.group_id == group.get(row.doc_id, row.doc_id), row
        assert row.kept == (row.group_id == row.doc_id)


def test_large_buckets_and_clusters_are_split(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BUCKET_ROWS", 20)
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 16)
    rng = random.Random(5)
    words = sentence(rng, 400).split(" ")
    rows = [(k, " ".join([*words[: 5 * k], f"only{k}", *words[5 * k + 1 :]])) for k in range(70)]
    got = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.group_id, r.n_links) for r in got} == {(0, 69)}


def test_few_links_are_kept_in_few_partitions(spark, monkeypatch):
    """However many partitions a shuffle has, each pass over a small graph leaves few files."""
    stored, checkpointed = [], graph.checkpointed
    monkeypatch.setattr(graph, "checkpointed", lambda rows: stored.append(checkpointed(rows)) or stored[-1])
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        links = spark.createDataFrame([(n, n + 1) for n in range(40) if n != 20], "a long, b long")
        found = {(r.node, r.component) for r in graph.components(links, "a", "b").collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == {(n, 0 if n <= 20 else 21) for n in range(41)}
    assert len(stored) > 1 and all(rows.rdd.getNumPartitions() <= 16 for rows in stored[1:])


def test_repeated_passages(docs, texts):
    seen = defaultdict(list)
    for i, text in texts:
        words = WORD.findall((text or "").lower())
        for k in range(len(words) - 49) if i is not None else ():
            seen[tuple(words[k : k + 50])].append((i, k))
    want = {(i, k + j) for places in seen.values() if len(places) > 1 for i, k in places for j in range(50)}
    rows = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, k) for r in rows for k in range(r.start, r.end)} == want


def test_passages_stay_where_they_occur_first(spark):
    rng = random.Random(9)
    shared, own = sentence(rng, 60), [sentence(rng, 30) for _ in range(6)]
    docs = spark.createDataFrame([(k, f"{own[2 * k]} {shared} {own[2 * k + 1]}") for k in range(3)] + [(3, shared), (4, None)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in passages.without_repeated_passages(docs).collect()}
    assert left == {0: f"{own[0]} {shared} {own[1]}", 1: f"{own[2]} {own[3]}", 2: f"{own[4]} {own[5]}", 4: None}


def test_passages_of_different_texts_with_one_id(spark):
    rng = random.Random(10)
    shared, own = sentence(rng, 60), [sentence(rng, n) for n in (30, 30, 10, 30, 45, 30)]
    docs = spark.createDataFrame([(min(k, 1), f"{own[2 * k]} {shared} {own[2 * k + 1]}") for k in range(3)], "doc_id long, text string")
    found = {(r.doc_id, r.start, r.end, r.first) for r in passages.repeated_passages(docs).collect()}
    assert found == {(0, 30, 90, True), (1, 10, 70, False), (1, 45, 105, False)}
    left = {r.text for r in passages.without_repeated_passages(docs).collect()}
    assert left == {f"{own[0]} {shared} {own[1]}", f"{own[2]} {own[3]}", f"{own[4]} {own[5]}"}


@pytest.mark.parametrize("job", [exact_dedup.exact_copies, near_dedup.near_copies, passages.repeated_passages, exact_dedup.without_exact_copies, near_dedup.without_near_copies, passages.without_repeated_passages])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []
