"""IP geolocation against a table of inclusive IPv4 ranges.

The lookup is a range join turned into an equi-join: each range is expanded
over the /16 blocks (the top 16 bits) it touches, each address joins on its
block and keeps the range whose bounds hold it. Disjoint ranges expand to at
most (ranges + 65,536) rows, so the expanded side stays proportional to the
range table, and no nested-loop join is ever planned. Addresses are made
distinct before the join, so a proxy address that carries a tenth of all
events costs one lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import ip as ipf

UNKNOWN_PLACE = "-"
_BLOCK_BITS = 16


def expand_ranges(ranges: DataFrame) -> DataFrame:
    """One row per (range, /16 block it overlaps); reversed or out-of-space
    ranges are skipped."""
    sound = ranges.where(
        (F.col("ip_from") <= F.col("ip_to"))
        & (F.col("ip_from") >= 0)
        & (F.col("ip_to") <= ipf.MAX_IPV4)
    )
    return sound.select(
        F.explode(
            F.sequence(
                F.shiftright(F.col("ip_from"), _BLOCK_BITS), F.shiftright(F.col("ip_to"), _BLOCK_BITS)
            )
        ).alias("block"),
        "ip_from",
        "ip_to",
        "country",
        "region",
        "city",
    )


def locate_numbers(addresses: DataFrame, ranges: DataFrame, number_col: str = "ip_number") -> DataFrame:
    """Adds range_from, country, region and city to rows with an IPv4 number.

    Left join: numbers in no range keep null place columns. If ranges overlap,
    the covering range with the largest ip_from wins.
    """
    expanded = expand_ranges(ranges)
    keyed = addresses.withColumn("block", F.shiftright(F.col(number_col), _BLOCK_BITS))
    joined = keyed.join(
        expanded.withColumnRenamed("block", "r_block"),
        (F.col("block") == F.col("r_block"))
        & F.col(number_col).between(F.col("ip_from"), F.col("ip_to")),
        "left",
    )
    place = F.struct("ip_from", "country", "region", "city")
    cols = [c for c in addresses.columns]
    return (
        joined.groupBy(*cols)
        .agg(F.max(place).alias("p"))
        .select(
            *cols,
            F.col("p.ip_from").alias("range_from"),
            F.col("p.country").alias("country"),
            F.col("p.region").alias("region"),
            F.col("p.city").alias("city"),
        )
    )


def ip_locations(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """One located row per distinct IP text of the events.

    Valid IPv4 texts get their range's country, region and city, or '-' in all
    three outside every range. Texts holding ':' are IPv6, which the IPv4 table
    cannot place: '-' in all three. Anything else gives no row.
    """
    distinct_ips = events.where(F.col("ip").isNotNull()).select("ip").distinct()
    classified = distinct_ips.select("ip", ipf.ipv4_number(F.col("ip")).alias("ip_number"))
    v4 = classified.where(F.col("ip_number").isNotNull())
    located = locate_numbers(v4, ranges).select(
        "ip",
        F.coalesce("country", F.lit(UNKNOWN_PLACE)).alias("country"),
        F.coalesce("region", F.lit(UNKNOWN_PLACE)).alias("region"),
        F.coalesce("city", F.lit(UNKNOWN_PLACE)).alias("city"),
    )
    v6 = classified.where(F.col("ip_number").isNull() & (F.instr(F.col("ip"), ":") > 0)).select(
        "ip",
        F.lit(UNKNOWN_PLACE).alias("country"),
        F.lit(UNKNOWN_PLACE).alias("region"),
        F.lit(UNKNOWN_PLACE).alias("city"),
    )
    return located.unionByName(v6)


def range_issues(ranges: DataFrame) -> DataFrame:
    """Problems of the range table: one row per (range, issue).

    'reversed' when ip_from > ip_to, 'out_of_range' when a bound leaves the
    IPv4 space, 'overlap' when another range shares an address; other_from is
    the smallest ip_from among the ranges it overlaps.

    Overlaps are found without comparing pairs: two ranges that share an
    address both touch that address's /16 block, so within each block, sorted
    by start, a range overlaps an earlier one exactly when it starts at or
    before the running maximum of earlier ends, and a later one exactly when
    the next start is at or before its end. Only the flagged ranges (none in a
    sound table) are then joined to their block neighbours to name other_from.
    """
    base = ranges.select("ip_from", "ip_to")
    reversed_ = base.where(F.col("ip_from") > F.col("ip_to")).select(
        "ip_from", "ip_to", F.lit("reversed").alias("issue"), F.lit(None).cast("long").alias("other_from")
    )
    out = base.where(
        (F.col("ip_from") < 0)
        | (F.col("ip_to") < 0)
        | (F.col("ip_from") > ipf.MAX_IPV4)
        | (F.col("ip_to") > ipf.MAX_IPV4)
    ).select("ip_from", "ip_to", F.lit("out_of_range").alias("issue"), F.lit(None).cast("long").alias("other_from"))

    lo = F.greatest(F.col("ip_from"), F.lit(0))
    hi = F.least(F.col("ip_to"), F.lit(ipf.MAX_IPV4))
    blocks = (
        base.where(F.col("ip_from") <= F.col("ip_to"))
        .withColumn("rid", F.monotonically_increasing_id())
        .where(lo <= hi)
        .select(
            "rid",
            "ip_from",
            "ip_to",
            F.explode(F.sequence(F.shiftright(lo, _BLOCK_BITS), F.shiftright(hi, _BLOCK_BITS))).alias("block"),
        )
    )
    in_block = Window.partitionBy("block").orderBy("ip_from", "ip_to", "rid")
    earlier = in_block.rowsBetween(Window.unboundedPreceding, -1)
    flagged = (
        blocks.select(
            "rid",
            "ip_from",
            "ip_to",
            "block",
            (
                (F.max("ip_to").over(earlier) >= F.col("ip_from"))
                | (F.lead("ip_from").over(in_block) <= F.col("ip_to"))
            ).alias("hit"),
        )
        .where(F.col("hit"))
        .select("rid", "ip_from", "ip_to", "block")
    )
    a = flagged.alias("a")
    b = blocks.alias("b")
    overlap = (
        a.join(
            b,
            (F.col("a.block") == F.col("b.block"))
            & (F.col("a.rid") != F.col("b.rid"))
            & (F.col("a.ip_from") <= F.col("b.ip_to"))
            & (F.col("b.ip_from") <= F.col("a.ip_to")),
        )
        .groupBy(F.col("a.rid").alias("rid"), F.col("a.ip_from").alias("ip_from"), F.col("a.ip_to").alias("ip_to"))
        .agg(F.min(F.col("b.ip_from")).alias("other_from"))
        .select("ip_from", "ip_to", F.lit("overlap").alias("issue"), "other_from")
    )
    return reversed_.unionByName(out).unionByName(overlap)


def ip_validity_profile(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows, distinct texts and located rows per kind of IP text.

    The per-row work is a map-side count per distinct text; only distinct texts
    reach the range join, and their located flag is joined back as counts.
    """
    per_text = events.groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    typed = per_text.select(
        "ip", "n", ipf.ip_kind(F.col("ip")).alias("kind"), ipf.ipv4_number(F.col("ip")).alias("ip_number")
    )
    v4 = typed.where(F.col("ip_number").isNotNull()).select("ip", "ip_number")
    located = locate_numbers(v4, ranges).where(F.col("range_from").isNotNull()).select(
        "ip", F.lit(True).alias("located")
    )
    return (
        typed.join(located, "ip", "left")
        .groupBy("kind")
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.count("ip").cast("long").alias("distinct_values"),
            F.coalesce(F.sum(F.when(F.col("located"), F.col("n"))), F.lit(0)).cast("long").alias("located_rows"),
        )
    )
