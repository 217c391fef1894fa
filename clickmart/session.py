"""Session settings and the shared work folder.

Jobs write their outputs and cut lineage under the folder the cluster names
in `spark.checkpoint.dir`, which every executor can reach. A job never picks a
machine-local folder on its own.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for their outputs"
        )
    return d.rstrip("/")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Lets JSON objects write a key twice, as JSON allows; the last value counts.

    Whatever parses JSON into variants calls this first, so that results don't depend
    on what ran before in the session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/clickmart/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, source: str, name: str) -> str:
    """Where `name` lasts for the raw tables under `source`: the same folder in every
    run and session, so later runs replace it, add to it or go on from it."""
    source = source.rstrip("/")
    place = f"{source.rsplit('/', 1)[-1]}-{hashlib.md5(source.encode()).hexdigest()[:8]}"
    return f"{shared_dir(spark)}/clickmart/lasting/{place}/{name}"
