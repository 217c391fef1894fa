"""Reading identifiers out of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def integer_text_or_null(c: Column) -> Column:
    """Integer text (optional sign, digits) as a long; anything else is null.

    Out-of-range values are null as well.
    """
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("long"))


def integer_text_strict(c: Column, what: str) -> Column:
    """Integer text as a long; other non-null text fails the job."""
    return F.when(c.isNull(), F.lit(None).cast("long")).when(
        c.rlike(INTEGER_TEXT) & c.try_cast("long").isNotNull(), c.try_cast("long")
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), c)).cast("long")
    )


def number_text_to_id(c: Column, what: str) -> Column:
    """Text read as a floating number and rounded half away from zero.

    So '100', '100.0' and '1e2' are one id. Text that is not a number fails
    the job; null stays null.
    """
    d = c.try_cast("double")
    return F.when(c.isNull(), F.lit(None).cast("long")).when(
        d.isNotNull(), F.round(d).cast("long")
    ).otherwise(F.raise_error(F.concat(F.lit(f"{what} is not a number: "), c)).cast("long"))


def digits_only_to_long(c: Column) -> Column:
    """Text of ASCII digits alone as a long, else null."""
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("long"))
