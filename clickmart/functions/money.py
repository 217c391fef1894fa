"""Currency and price cleaning, and conversion to US dollars.

Decimal widths are chosen so that no intermediate result is rounded:
a price of decimal(19,2) times a rate of decimal(18,9) is exactly
decimal(38,11), which is then rounded once to cents.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmart import config

# Left-to-right mark, right-to-left mark and Arabic letter mark.
DIRECTION_MARKS = "[\u200e\u200f\u061c]"

PRICE_TYPE = "decimal(19,2)"


def strip_direction_marks(c: Column) -> Column:
    """Removes direction marks and trims white space (Unicode) at both ends."""
    no_marks = F.regexp_replace(c, DIRECTION_MARKS, "")
    return F.regexp_replace(no_marks, r"(?U)^\s+|\s+$", "")


def currency_map(tokens: dict[str, str] | None = None) -> Column:
    tokens = config.CURRENCY_TOKENS if tokens is None else tokens
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(tokens.items())])


def currency_to_iso(c: Column, tokens: dict[str, str] | None = None) -> Column:
    """Shop currency token to ISO code.

    The token is looked up after removing direction marks and trimming. A
    null token gives the default currency; an unknown one is returned as it
    came, uncleaned.
    """
    cleaned = strip_direction_marks(c)
    return F.coalesce(
        F.try_element_at(currency_map(tokens), cleaned), c, F.lit(config.DEFAULT_CURRENCY)
    )


def strip_non_ascii(c: Column) -> Column:
    """Keeps printable ASCII only (U+0020 to U+007E)."""
    return F.regexp_replace(c, r"[^\x20-\x7E]", "")


def normalize_price_text(c: Column) -> Column:
    """Locale price text to plain decimal text, or null when the style is unknown.

    After dropping non-printable and non-ASCII characters: a text ending in a
    comma and two digits uses the comma as decimal mark (dots, apostrophes and
    spaces are grouping); one ending in a dot and two digits uses the dot
    (commas and apostrophes are grouping). Blank text and any other ending give
    null.
    """
    raw = strip_non_ascii(c)
    return (
        F.when(F.trim(raw) == "", F.lit(None).cast("string"))
        .when(raw.rlike(r",[0-9]{2}$"), F.replace(F.regexp_replace(raw, r"[.' ]", ""), F.lit(","), F.lit(".")))
        .when(raw.rlike(r"\.[0-9]{2}$"), F.regexp_replace(raw, r"[,']", ""))
    )


def parse_locale_price(c: Column) -> Column:
    """Locale price text to decimal(19,2); text that still is no number is null."""
    return normalize_price_text(c).try_cast(PRICE_TYPE)


def price_outcome(c: Column) -> Column:
    """'empty', 'parsed' or 'unparsed' for a raw price text."""
    raw = strip_non_ascii(c)
    return (
        F.when(c.isNull() | (F.trim(raw) == ""), F.lit("empty"))
        .when(parse_locale_price(c).isNotNull(), F.lit("parsed"))
        .otherwise(F.lit("unparsed"))
    )


def unit_usd(price: Column, rate: Column) -> Column:
    """Unit price in USD, rounded to cents: a missing price counts as zero,
    a missing rate gives null."""
    return F.round(F.coalesce(price, F.lit(0).cast(PRICE_TYPE)) * rate.cast("decimal(18,9)"), 2)


def weighted_price(revenue: Column, quantity: Column) -> Column:
    """revenue / quantity, rounded half away from zero to 9 decimals.

    The operand widths make Spark's decimal division produce scale 9 directly
    from the exact quotient, so there is a single rounding. A zero or null
    quantity gives null.
    """
    return F.try_divide(revenue.cast("decimal(31,2)"), quantity.cast("decimal(20,0)")).cast(
        "decimal(38,9)"
    )


def divide_round(amount: Column, count: Column, scale: int = 2) -> Column:
    """amount / count rounded half away from zero to `scale` decimals, exactly.

    The division is done on whole units of 10^-scale with an integer quotient
    and remainder, so no intermediate rounding can move the result, however
    large the count. A zero or null count gives null.
    """
    units = (amount * F.lit(10**scale)).cast("decimal(38,0)")
    n = count.cast("decimal(20,0)")
    rem = F.when(n != 0, units % n)
    whole = F.try_divide(units - rem, n).cast("decimal(38,0)")
    bump = F.when(F.abs(rem) * 2 >= F.abs(n), F.signum(units).cast("decimal(38,0)")).otherwise(
        F.lit(0).cast("decimal(38,0)")
    )
    return ((whole + bump) / F.lit(10**scale)).cast(f"decimal(38,{scale})")
