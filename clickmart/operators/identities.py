"""Persons behind devices, accounts and email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.sources.lake import stored

KINDS = ("device", "user", "email")


def _state(pairs: DataFrame) -> tuple:
    return tuple(
        pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    )


def smallest_reachable(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, root) per linked node: the smallest node that links lead to.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Trees flatten
    into stars in a number of rounds that grows with the logarithm of the
    longest chain. Each round's pairs are written to the shared work folder.
    The smallest neighbours are written before they are joined, so a node with
    very many links is an ordinary skewed join key that Spark can split.
    Self-links and links with a null end are ignored; nodes without links are
    absent from the result.
    """
    pairs = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct(),
        "links",
    )
    before = _state(pairs)
    while before[0]:
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            pairs.select("low", "high")
        )
        lowest = stored(
            both.groupBy("node").agg(F.min("other").alias("root"))
            .select("node", F.least("node", "root").alias("root")),
            "links",
        )
        larger = (
            both.where("other > node").join(lowest, "node")
            .select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        )
        roots = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = (
            larger.join(roots, "high").where("low <> root")
            .select(F.col("low").alias("high"), F.col("root").alias("low"))
        )
        pairs = stored(smaller.union(roots).distinct(), "links")
        after = _state(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("root"))


def link_visitor_identities(events: DataFrame) -> DataFrame:
    """(kind, value, person_id) of every device, user id and email address in the events.

    Identifiers of one event belong to one person, and so do those that a chain of
    events connects. person_id is the person's smallest `kind:value`. Email addresses
    are compared in lower case, without white space at their ends; null and '' identify
    nobody."""
    email = F.regexp_replace(F.lower("email_address"), r"(?U)^\s+|\s+$", "")
    values = {"device": F.col("device_id"), "user": F.col("user_id_db").cast("string"), "email": email}
    met = stored(
        events.select(*[F.when(v != "", F.concat(F.lit(f"{kind}:"), v)).alias(kind) for kind, v in values.items()]).distinct(),
        "identities",
    )
    # The first identifier of an event stands for it: the others link to that one.
    links = met.select(
        F.coalesce(*KINDS).alias("one"), F.explode(F.array_compact(F.array(*KINDS))).alias("other")
    )
    found = links.select(F.col("other").alias("node")).distinct()
    persons = smallest_reachable(links, "one", "other")
    return found.join(persons, "node", "left").select(
        F.substring_index("node", ":", 1).alias("kind"),
        F.expr("substring(node, locate(':', node) + 1)").alias("value"),
        F.coalesce("root", "node").alias("person_id"),
    )
