"""Personal data in texts: patterns propose, checksums confirm, nearby words weigh.

Everything is a DataFrame expression over one row, so a document is never
shuffled and each pattern reads its text only where a cheap look finds a
character that all of its matches hold.

The patterns use possessive quantifiers (``++``, ``*+``).  They match what plain
ones would, but in time linear in the text and without recursion, so a text of a
million digits is as safe as any other.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 512  # positions are summed in blocks of so many matches
NEARBY = 40  # characters before a match that count as its surroundings
KEPT = 0.5  # findings below this score are doubtful

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


class Kind(NamedTuple):
    name: str
    holds: str  # a pattern of one character or two that every match holds
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float  # of a confirmed match with neutral surroundings
    raised_by: str  # words nearby that speak for the kind
    lowered_by: str  # and words that speak against it


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits add up to a multiple of ten, every second one from the right doubled."""
    doubled = lambda digit: F.translate(digit, "0123456789", "0246813579")
    values = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 1, doubled(d)).otherwise(d).cast("int"))
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1."""
    turned = F.split(F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4))), "")
    letter = lambda c: c >= "A"
    step = lambda rest, c: F.when(letter(c), rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97
    return F.aggregate(turned, F.lit(0), step) == 1


# In the order in which findings are listed.
KINDS = (
    Kind(
        "email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True), 0.9, "mail|write|contact|contacto|correo|courriel|schreib", "example|sample|beispiel|ejemplo|exemple",
    ),
    Kind(
        "ip", r"[0-9]\.", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), 0.7, "ip|address|adresse|host|server|login", "version|release|section|kapitel|chapter",
    ),
    Kind(
        "card", "[0-9]{2}|[0-9][ -][0-9]", r"(?=[0-9][ -]?[0-9])[0-9]++(?:[ -][0-9]++)*+",
        lambda m: F.length(digits(m)).between(13, 19) & passes_luhn(digits(m)), 0.8,
        "card|visa|carte|karte|tarjeta|credit|kredit", "order|tracking|invoice|serial|isbn|rechnung|factura|facture",
    ),
    Kind(
        "phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: F.length(digits(m)).between(9, 15), 0.8, "tel|phone|call|mobile|fax|handy|telefon|telefono|appel", "sum|total|score",
    ),
    Kind(
        "iban", "[A-Z]{2}[0-9]{2}",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        lambda m: passes_mod_97(F.replace(m, F.lit(" "))), 0.6, "iban|account|bank|konto|compte|cuenta", "serial|order|part|model|licen[cs]e",
    ),
)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_totals(lengths: Column) -> Column:
    """The sum of an array's numbers up to and including each of them.

    Appending to an array copies it; within blocks that costs little.
    """
    add = lambda totals, length: F.array_append(totals, F.element_at(totals, -1) + length)
    sums = lambda numbers: F.aggregate(numbers, F.array(F.lit(0)), add)
    blocks = lambda all_lengths: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_lengths) - 1) / BLOCK).cast("int")), lambda b: sums(F.slice(all_lengths, b * BLOCK + 1, BLOCK))
    )
    shifted = lambda parts: F.flatten(
        F.zip_with(
            parts, F.slice(sums(F.transform(parts, lambda p: F.element_at(p, -1))), F.lit(1), F.size(parts)),
            lambda part, before: F.transform(F.slice(part, F.lit(2), F.size(part) - 1), lambda total: total + before),
        )
    )
    return once(lengths, lambda known: F.when(F.size(known) > 0, once(blocks(known), shifted)).otherwise(F.array().cast("array<int>")))


def findings_of(text: Column, kind: Kind) -> Column:
    """The confirmed matches of one kind in their order, with places, surroundings weighed."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    pieces = F.filter(
        F.zip_with(matches, gaps, lambda m, gap: F.struct(
            m.alias("value"), F.lower(F.right(gap, F.lit(NEARBY))).alias("before"), (F.length(gap) + F.length(m)).alias("length")
        )),
        lambda piece: piece["value"].isNotNull(),
    )
    placed = once(pieces, lambda all_pieces: F.zip_with(
        all_pieces, running_totals(F.transform(all_pieces, lambda p: p["length"])), lambda p, end: F.struct(
            p["value"].alias("value"), p["before"].alias("before"), end.alias("end")
        )
    ))
    near = lambda words, before: F.when(before.rlike(rf"\b(?:{words})"), 0.2).otherwise(0.0)
    scored = F.transform(F.filter(placed, lambda p: kind.confirmed(p["value"])), lambda p: F.struct(
        F.lit(kind.name).alias("kind"),
        (p["end"] - F.length(p["value"])).alias("start"),
        p["end"].alias("end"),
        p["value"].alias("value"),
        F.round(F.least(kind.score + near(kind.raised_by, p["before"]) - near(kind.lowered_by, p["before"]), F.lit(1.0)), 2).alias("score"),
    ))
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,score:double>>")
    return F.when(text.rlike(kind.holds), scored).otherwise(nothing)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """E-mail and IP addresses, card, phone and account numbers in whole texts.

    Returns one row per row of ``docs``: the id and ``findings``, an array of
    ``(kind, start, end, value, score)`` by kind in the order of ``KINDS`` and
    then by place.  Places count code points from 0, ``end`` exclusive.  Matches of
    one kind never overlap; those that fail their checksum, number of digits or
    range are left out, and what is inside them isn't tried again.

    The score runs from 0 to 1.  It is the kind's own, raised or lowered by
    words in the 40 characters before the match (from the previous match of that
    kind on).  Only an account number beside words that speak against it
    falls below ``KEPT``.

    A null or empty text has no findings.  Repeated rows and null ids are kept as
    they are, an empty table gives an empty result, and other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col), F.concat(*(findings_of(text, kind) for kind in KINDS)).alias("findings"))
