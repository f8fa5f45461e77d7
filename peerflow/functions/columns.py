"""Built-in column expressions for the domain's recurring rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
NOON_US = 12 * 3600 * MICROS_PER_SECOND

# Characters with a meaning in Java regular expressions; a block name is
# matched literally, so each of them is escaped.
_REGEX_SPECIAL = set("\\^$.|?*+()[]{}-&#!<>=:,/'\"~`@%;")


def block_regex(block: str) -> str:
    """Regex selecting titles of a block: the block name (any case), digits, '_', more.

    ``C`` does not select ``CPP1_x`` because a digit must follow the name.
    """
    literal = "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in block)
    return "(?su)^(?i:" + literal + ")[0-9]+_.+\\z"


def in_block(title: Column, block: str) -> Column:
    """True when ``title`` belongs to ``block``."""
    return title.rlike(block_regex(block))


def time_text(time_us: Column) -> Column:
    """``HH:mm:ss``, with a six-digit fraction only when not a whole second."""
    seconds = F.floor(time_us / MICROS_PER_SECOND).cast("long")
    fraction = F.pmod(time_us, F.lit(MICROS_PER_SECOND))
    whole = F.format_string(
        "%02d:%02d:%02d",
        (seconds / 3600).cast("long"),
        F.pmod(seconds / 60, F.lit(60)).cast("long"),
        F.pmod(seconds, F.lit(60)),
    )
    text = F.when(fraction == 0, whole).otherwise(F.concat(whole, F.format_string(".%06d", fraction)))
    return F.when(time_us.isNotNull(), text)


_TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,6}))?$"


def time_us_from_text(text: Column) -> Column:
    """Parse ``HH:mm:ss[.ffffff]`` into microseconds since midnight; NULL if malformed."""
    ok = text.rlike(_TIME_PATTERN)
    h = F.regexp_extract(text, _TIME_PATTERN, 1).cast("long")
    m = F.regexp_extract(text, _TIME_PATTERN, 2).cast("long")
    s = F.regexp_extract(text, _TIME_PATTERN, 3).cast("long")
    frac = F.rpad(F.regexp_extract(text, _TIME_PATTERN, 5), 6, "0").cast("long")
    value = ((h * 60 + m) * 60 + s) * MICROS_PER_SECOND + frac
    return F.when(ok & (h < 24) & (m < 60) & (s < 60), value)


def int_div(a: Column, b: Column) -> Column:
    """Integral division (SQL ``div``), exact for 64-bit values."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def percent_floor(part: Column, whole: Column) -> Column:
    """``part * 100`` integer-divided by ``whole``; NULL when ``whole`` is 0."""
    return F.when(whole != 0, int_div(part.cast("long") * 100, whole))


def percent_2dp(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to 2 decimals, as decimal(5,2).

    Computed in integer hundredths so no intermediate rounding can move the
    result across a half.
    """
    hundredths = int_div(part.cast("long") * 20000 + whole.cast("long"), whole.cast("long") * 2)
    return F.when(whole != 0, (hundredths.cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast("decimal(5,2)"))


def ratio_2dp(part: Column, whole: Column) -> Column:
    """``part / whole`` rounded half up to 2 decimals, as decimal(18,2); NULL when ``whole`` is 0."""
    hundredths = int_div(part.cast("long") * 200 + whole.cast("long"), whole.cast("long") * 2)
    return F.when(whole != 0, (hundredths.cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)"))


def month_name(month: Column, pad: bool) -> Column:
    """English month name of a month number; blank-padded to 9 characters if ``pad``."""
    name = F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")
    return F.rpad(name, 9, " ") if pad else name
