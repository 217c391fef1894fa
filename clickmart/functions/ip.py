"""IP address text: validation, classification and IPv4 numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four dot-separated decimal parts of 1 to 3 digits each.
_IPV4_SHAPE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"

MAX_IPV4 = (1 << 32) - 1


def ipv4_number(c: Column) -> Column:
    """IPv4 text to its 32-bit number; null unless the text is a valid IPv4.

    Valid means four dot-separated decimal parts of 1 to 3 digits, each 0 to
    255, and nothing else.
    """
    parts = F.split(c, r"\.")
    octets = [F.element_at(parts, i).cast("long") for i in range(1, 5)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    number = (octets[0] * (1 << 24)) + (octets[1] * (1 << 16)) + (octets[2] * (1 << 8)) + octets[3]
    return F.when(c.rlike(_IPV4_SHAPE) & in_range, number)


def ip_kind(c: Column) -> Column:
    """'ipv4', 'ipv6' (contains ':'), 'empty', 'null' or 'malformed'."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(ipv4_number(c).isNotNull(), F.lit("ipv4"))
        .when(F.instr(c, ":") > 0, F.lit("ipv6"))
        .when(c == "", F.lit("empty"))
        .otherwise(F.lit("malformed"))
    )
