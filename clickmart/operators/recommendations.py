"""Which visitors will buy, and which products they look at together."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart import config
from clickmart.operators.reports import browse_rows
from clickmart.sources.lake import stored

WEEK = 7 * 86400
WEEKS_LEARNED = 3
PENALTY = 1e-4
# So many pairs of products are counted or ranked in one task, whatever their number in all.
PAIRS_PER_TASK = 1 << 21


def _tasks(pairs: int | None) -> int:
    return max(1, math.ceil((pairs or 0) / PAIRS_PER_TASK))


def related_products(events: DataFrame, most: int = 10) -> DataFrame:
    """For each product the `most` others that share the largest part of its visitors.

    similarity is visitors of both over visitors of either; ties go to more shared
    visitors, then to the smaller product id.

    Visitors who saw the same products are merged and counted before products are
    paired, and those who saw one product pair nothing. So the work grows with the
    different selections, each no longer than the catalogue, and not with the visitors.
    More pairs make more tasks, not larger ones; a long selection is shared out, too."""
    seen = browse_rows(events).where((F.col("pid") != "") & F.col("device_id").isNotNull()).distinct()
    selections = stored(
        seen.groupBy("device_id").agg(F.array_sort(F.collect_set("pid")).alias("pids"))
        .groupBy("pids").agg(F.count(F.lit(1)).alias("visitors"), F.min("device_id").alias("selection")),
        "related_products",
    )
    members = selections.select("selection", "visitors", F.explode("pids").alias("pid"))
    sizes = stored(members.groupBy("pid").agg(F.sum("visitors").alias("size")), "related_products")
    several = selections.where(F.size("pids") > 1)
    n = F.size("pids").cast("bigint")
    step = F.greatest(F.lit(1), F.floor(PAIRS_PER_TASK / n)).cast("int")
    shares = several.select("*", step.alias("step"), F.explode(F.sequence(F.lit(1), F.size("pids"), step)).alias("start"))
    dealt = shares.repartition(_tasks(several.agg(F.sum(n * n)).first()[0]), "selection", "start")
    one = dealt.select("visitors", "pids", F.explode(F.slice("pids", F.col("start"), F.col("step"))).alias("a"))
    counted = one.select("visitors", "a", F.explode("pids").alias("b")).where("a < b").groupBy("a", "b").agg(F.sum("visitors").alias("shared_visitors"))
    similarity = F.col("shared_visitors") / (F.col("size_a") + F.col("size_b") - F.col("shared_visitors"))
    pairs = stored(
        counted.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
        .select("a", "b", "shared_visitors", similarity.alias("similarity")),
        "related_products",
    )
    rated = pairs.union(pairs.select("b", "a", "shared_visitors", "similarity"))
    # A product's partners fall into `most` parts. If none is empty, at least `most` partners reach the
    # lowest of the parts' best similarities; those below it can't be listed and are not moved.
    part = F.pmod(F.xxhash64("b"), F.lit(max(most, 1)))
    tops = rated.groupBy("a", part.alias("part")).agg(F.max("similarity").alias("top"))
    lowest = tops.groupBy("a").agg(F.min("top").alias("lowest"), F.count(F.lit(1)).alias("parts"))
    lowest = stored(lowest.where(F.col("parts") >= most).drop("parts"), "related_products")
    near = rated.join(lowest, "a", "left").where(F.col("lowest").isNull() | (F.col("similarity") >= F.col("lowest")))
    near = near.drop("lowest").repartition(_tasks(2 * pairs.count()), "a")
    best = Window.partitionBy("a").orderBy(F.desc("similarity"), F.desc("shared_visitors"), "b")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        F.col("a").alias("product_id"), "rank", F.col("b").alias("related_product_id"), "shared_visitors", "similarity"
    )


def _history(end: int) -> list[Column]:
    """What is known of a device at `end`: its events in the week before and in all time."""
    before = F.col("time_stamp") < end
    kinds = {"all": F.lit(True), "cart": F.col("collection") == "add_to_cart_action", "bought": F.col("collection") == config.CHECKOUT}
    spans = {"week": before & (F.col("time_stamp") >= end - WEEK), "ever": before}
    return [
        F.log1p(F.count_if(inside & kind)).alias(f"{name}_{span}")
        for span, inside in spans.items()
        for name, kind in kinds.items()
    ]


def predict_buyers(events: DataFrame, start: int) -> DataFrame:
    """(device_id, score): the probability that a device seen before `start` checks out
    in the week from then on.

    A logistic regression learns from the last weeks before `start`: what devices had
    done up to each of them, and who checked out in it. Later events and those without
    a time are never read. Without a checkout to learn from, every score is 0."""
    rows = (
        events.where((F.col("time_stamp") < start) & F.col("device_id").isNotNull())
        .select("_id", "device_id", "time_stamp", "collection").dropDuplicates(["_id"])
    )
    ends = [start - weeks * WEEK for weeks in range(WEEKS_LEARNED + 1)]
    known = [
        F.struct(
            F.struct(*_history(end)).alias("history"),
            (F.min("time_stamp") < end).alias("seen"),
            F.max(((F.col("collection") == config.CHECKOUT) & F.col("time_stamp").between(end, end + WEEK - 1)).cast("double")).alias("label"),
        )
        for end in ends
    ]
    devices = stored(rows.groupBy("device_id").agg(F.array(*known).alias("weeks")), "predict_buyers")
    now = devices.select("device_id", F.col("weeks")[0]["history"].alias("history")).select("device_id", "history.*")
    past = devices.select(F.explode(F.slice("weeks", 2, WEEKS_LEARNED)).alias("week")).where("week.seen")
    past = past.select("week.history.*", "week.label")
    if past.where("label = 1").isEmpty():
        return now.select("device_id", F.lit(0.0).alias("score"))
    features = VectorAssembler(inputCols=now.columns[1:], outputCol="features")
    model = LogisticRegression(regParam=PENALTY, tol=1e-8, maxIter=200).fit(features.transform(past))
    total = F.lit(float(model.intercept))
    for name, weight in zip(features.getInputCols(), model.coefficients, strict=True):
        total += F.col(name) * float(weight)
    return now.select("device_id", (1 / (1 + F.exp(-total))).alias("score"))
