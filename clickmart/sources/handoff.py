"""CSV hand-off files held as text bodies: records to JSON lines.

Each body is split into records and cells with regular expressions that
follow the CSV quoting rules (double quotes, doubled quotes inside, commas and
line breaks inside quoted cells), all inside the JVM. A file's header, record
numbers and short rows are all found within its own row, so nothing is shuffled.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart import config, schemas
from clickmart.functions.ids import INTEGER_TEXT
from clickmart.operators.routing import route_table
from clickmart.sources.versioned import VersionedTable

TARGETS = ("ip_locations", "product_ids_to_crawl", "crawl_product")
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

log = logging.getLogger(__name__)

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_PLAIN = r'[^,"\r\n]*+'
_CELL = f"(?:{_QUOTED}|{_PLAIN})"
RECORD = f"{_CELL}(?:,{_CELL})*+"
# Every cell follows a comma; one is put before the record's first.
CELL = f",({_QUOTED}|{_PLAIN})"


def _cells(record: Column) -> Column:
    """A record's cells, quotes removed."""
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL), 1),
        lambda c: F.when(
            c.startswith('"'), F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(c),
    )


def csv_files(files: DataFrame) -> DataFrame:
    """(file_name, header, data, short_rows) per file: the header's cells, the
    cells of each other non-blank record, and how many of those have fewer
    cells than the header. A leading byte-order mark is dropped."""
    body = F.regexp_replace(F.col("body"), "^\ufeff", "")
    records = F.array_remove(F.regexp_extract_all(body, F.lit(RECORD), 0), "")
    cells = files.select("file_name", F.transform(records, _cells).alias("cells")).where(F.size("cells") > 0)
    split = cells.select(
        "file_name",
        F.element_at("cells", 1).alias("header"),
        F.slice("cells", F.lit(2), F.size("cells")).alias("data"),
    )
    return split.withColumn("short_rows", F.size(F.filter("data", lambda c: F.size(c) < F.size("header"))))


def convert_handoff_csv(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, refused files).

    rows: file_name, row_no (1 = first data row), record (header name → cell
    text; extra cells dropped) for every file whose data rows all have at least
    as many cells as the header. A name that the header has twice takes the last
    of its cells. refused: file_name and the number of short rows.
    """
    parsed = csv_files(files)
    columns = F.transform("header", lambda name, i: F.named_struct(F.lit("name"), name, F.lit("at"), i + 1))
    last = F.filter(
        columns, lambda c: ~F.array_contains(F.slice("header", c["at"] + 1, F.size("header")), c["name"])
    )
    rows = (
        parsed.where(F.col("short_rows") == 0)
        .select("file_name", last.alias("last"), F.posexplode("data").alias("pos", "cells"))
        .select(
            "file_name",
            (F.col("pos") + 1).cast("long").alias("row_no"),
            F.map_from_arrays("last.name", F.transform("last.at", lambda at: F.get("cells", at - 1))).alias("record"),
        )
    )
    return rows, parsed.where(F.col("short_rows") > 0).select("file_name", "short_rows")


def write_jsonl_per_file(rows: DataFrame, out: str) -> None:
    """Writes one JSON-lines output per accepted input file, in a folder named
    after it: one object per record, keyed by the header, in row order. A long
    file is split over several parts."""
    (
        rows.repartitionByRange("file_name", "row_no")
        .sortWithinPartitions("file_name", "row_no")
        .select("file_name", F.to_json("record").alias("value"))
        .write.partitionBy("file_name")
        .text(out)
    )


def _cell_fits(cell: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return cell.isNull() | (cell.rlike(INTEGER_TEXT) & cell.try_cast(dtype).isNotNull())
    if isinstance(dtype, T.DoubleType):
        return cell.isNull() | cell.rlike(DECIMAL_TEXT)
    return F.lit(True)


def _record_fits(schema: T.StructType) -> Column:
    """Whether a record has only columns of the schema, and cells that their types take."""
    names = F.array(*[F.lit(n) for n in schema.names])
    fits = F.size(F.array_except(F.map_keys("record"), names)) == 0
    for f in schema.fields:
        fits = fits & _cell_fits(F.try_element_at("record", F.lit(f.name)), f.dataType)
    return fits


def load_handoff_tables(
    files: DataFrame, tables: dict[str, VersionedTable], quarantine: VersionedTable, work: str
) -> DataFrame:
    """Replaces the typed warehouse tables by the records of the hand-off files.

    A file's name picks its table (one of TARGETS); others are ignored. Text columns
    take any cell, integer columns integer text within 64 bits, and decimal columns a
    decimal number, exponents allowed; columns that the header lacks are null. A record
    with another column or a cell that doesn't fit goes whole into `quarantine`, with
    its file, number and cells. Files with a short row are refused whole. `work` is a
    new folder.

    Columns: file_name, target_table, refused, loaded, rejected; one row per routed file."""
    spark = files.sparkSession
    routes = tuple(r for r in config.ROUTE_PREFIXES if r[1] in TARGETS)
    target = route_table(F.col("file_name"), routes)
    routed = files.withColumn("target_table", target).where(F.col("target_table").isNotNull())
    rows, refused = convert_handoff_csv(routed)
    fits = F.lit(False)
    for name in TARGETS:
        fits = F.when(target == name, _record_fits(schemas.ROUTED_TABLES[name])).otherwise(fits)
    rows.select("*", target.alias("target_table"), fits.alias("fits")).write.parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records")
    for name in TARGETS:
        fitting = records.where((F.col("target_table") == name) & F.col("fits"))
        cells = [F.try_element_at("record", F.lit(f.name)).cast(f.dataType).alias(f.name) for f in schemas.ROUTED_TABLES[name]]
        tables[name].commit(fitting.select(*cells))
        log.info("loaded %d rows into %s", tables[name].rows_written, name)
    quarantine.commit(records.where(~F.col("fits")).select("target_table", "file_name", "row_no", "record"))
    log.info("rejected %d records", quarantine.rows_written)
    counts = records.groupBy("file_name").agg(F.count_if("fits").alias("loaded"), F.count_if(~F.col("fits")).alias("rejected"))
    return (
        routed.select("file_name", "target_table")
        .join(refused, "file_name", "left")
        .join(counts, "file_name", "left")
        .select(
            "file_name",
            "target_table",
            F.col("short_rows").isNotNull().alias("refused"),
            F.coalesce("loaded", F.lit(0)).alias("loaded"),
            F.coalesce("rejected", F.lit(0)).alias("rejected"),
        )
    )
