"""The history of customers' email addresses, one row per address and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.operators import staging
from clickmart.sources.versioned import VersionedTable

USER = "user_id_db"
DAY = 86_400


def _changes(rows: DataFrame, *place: str) -> DataFrame:
    """The rows whose address differs from the one before, within each place."""
    order = Window.partitionBy(USER, *place).orderBy("time_stamp", "_id")
    before = rows.withColumn("before", F.lag("email_address").over(order))
    return before.where("before is null or before != email_address").drop("before")


def address_versions(events: DataFrame) -> DataFrame:
    """One row per period in which a customer's checkouts gave one email address.

    Columns: user_id_db, version (1 for the oldest), email_address (lower-cased,
    'Not defined' when null), valid_from (time of the period's first checkout),
    valid_to (start of the next period, null for the newest), is_current. An
    address that comes back opens a new version. Checkouts without a time or an
    integer user id are left out; copies of an event change nothing."""
    checkouts = staging.checkout_events(events).where(F.col("time_stamp").isNotNull())
    named = staging.customer_columns(checkouts, "time_stamp", "_id").where(F.col(USER).isNotNull())
    # Changes within each day come first, so a user with very many checkouts is never sorted whole.
    daily = _changes(named.withColumn("day", F.floor(F.col("time_stamp") / DAY)), "day").drop("day")
    order = Window.partitionBy(USER).orderBy("time_stamp", "_id")
    following = F.lead("time_stamp").over(order)
    return _changes(daily).select(
        USER,
        F.row_number().over(order).cast("bigint").alias("version"),
        "email_address",
        F.col("time_stamp").alias("valid_from"),
        following.alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def snapshot(versions: DataFrame, table: VersionedTable, work: str) -> DataFrame:
    """Brings the history in `table` up to `versions`, user by user; returns the table.

    Only users whose history changed are written, with all their versions, so the same
    events once more write nothing. Users without events keep their history. `work`
    is a new folder."""
    versions.write.parquet(work)
    versions = versions.sparkSession.read.schema(versions.schema).parquet(work)
    current = table.read()
    if current is None:
        return table.commit(versions)
    changed = versions.exceptAll(current).select(USER).distinct()
    return table.merge(versions.join(changed, USER, "left_semi"))
