"""Personal data found by Spark expressions against plain Python; all names and numbers are made up for the test."""

import random
import re

from peerflow.llm.personal_data import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(number)):
        value = int(digit) * (2 if place % 2 else 1)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def confirmed(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def plain_findings(text: str) -> list[tuple]:
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if confirmed(k, m.group())]


def found(spark, texts: list) -> dict:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [tuple(f) for f in r.findings] for r in personal_data(docs).collect()}


def test_findings_equal_plain_search(spark):
    rng = random.Random(5)
    pieces = [*"0123456789", *"..  --+@()", "a", "B", "_", "é", "😀", "\n", "4111111111111111", "4111 1111-1111 1111", "255", "a@b.co", "10.0.0.1", "+1 (017) 555-7713"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 120))) for _ in range(1500)]
    findings = found(spark, texts)
    kinds = set()
    for doc_id, text in enumerate(texts):
        got = [f[:3] for f in findings[doc_id] if f[0] != "iban"]
        assert got == plain_findings(text), text
        assert all(text[start:end] == value for _, start, end, value, _ in findings[doc_id])
        kinds |= {f[0] for f in got}
    assert kinds == set(PLAIN)


def test_positions_in_long_texts(spark):
    many = "x 10.0.0.1, a@b.co; " * 3000
    digits, dotted, letters = "1" * 300_000, "a@" + "b." * 100_000 + "co", "a" * 300_000
    findings = found(spark, [many, digits, dotted, letters])
    assert [f[:3] for f in findings[0]] == plain_findings(many)
    assert findings[1] == findings[3] == []
    assert [f[:3] for f in findings[2]] == [("email", 0, len(dotted))]


def test_account_numbers_need_their_checksum_and_fitting_words(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB83 WEST 1234 5698 7654 32.", "serial GB82WEST12345698765432", "at GB82WEST12345698765432"]
    scores = [[f[4] for f in findings if f[0] == "iban"] for _, findings in sorted(found(spark, texts).items())]
    assert scores == [[0.8], [], [0.4], [0.6]]


def test_words_nearby_move_the_score_but_drop_nothing(spark):
    texts = ["credit card 4111111111111111", "here 4111111111111111", "order 4111111111111111"]
    assert [findings[0][4] for _, findings in sorted(found(spark, texts).items())] == [1.0, 0.8, 0.6]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a@b.co", 1), (1, None, 2), (1, None, 2), (2, "", 3)], "doc_id long, text string, findings int")
    rows = personal_data(docs).collect()
    assert sorted(((r.doc_id or 0), len(r.findings)) for r in rows) == [(0, 1), (1, 0), (1, 0), (2, 0)]
    assert personal_data(docs.limit(0)).count() == 0
