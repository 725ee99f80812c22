"""Explicit schemas of the landed inputs, plus scan and sink helpers.

Every landed table is read with its declared schema, never inferred, so a
malformed file fails at the scan instead of changing a column's type
downstream.  Tables live as ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOARD = T.StructType([T.StructField("class_code", T.StringType()), T.StructField("exchange", T.StringType())])
SPLIT_EVENT = T.StructType([T.StructField("date", T.StringType()), T.StructField("ratio", T.DoubleType())])

SCHEMAS: dict[str, T.StructType] = {
    "daily_history": T.StructType([
        T.StructField("secid", T.StringType()), T.StructField("tradedate", T.StringType()),
        T.StructField("boardid", T.StringType()), T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()), T.StructField("volume", T.LongType()),
    ]),
    "split_events": T.StructType([
        T.StructField("ticker", T.StringType()), T.StructField("events", T.ArrayType(SPLIT_EVENT)),
    ]),
    "key_rates": T.StructType([
        T.StructField("row_no", T.LongType()), T.StructField("rate_ts", T.TimestampType()),
        T.StructField("rate", T.StringType()),
    ]),
    "deny_lists": T.StructType([
        T.StructField("list_name", T.StringType()), T.StructField("position", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]),
    "instruments": T.StructType([
        T.StructField("ticker", T.StringType()), T.StructField("short_name", T.StringType()),
        T.StructField("display_name", T.StringType()), T.StructField("instrument_type", T.StringType()),
        T.StructField("issuer_name", T.StringType()), T.StructField("trading_currency", T.StringType()),
        T.StructField("sub_type", T.StringType()), T.StructField("business_sector", T.StringType()),
        T.StructField("business_sector_id", T.StringType()), T.StructField("boards", T.ArrayType(BOARD)),
    ]),
    "quotes": T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("ticker", T.StringType()),
        T.StructField("class_code", T.StringType()), T.StructField("last", T.DoubleType()),
        T.StructField("volume", T.LongType()), T.StructField("ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
    ]),
    "news_payloads": T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("ticker", T.StringType()),
        T.StructField("query", T.StringType()), T.StructField("date_from", T.StringType()),
        T.StructField("date_to", T.StringType()), T.StructField("fetched_ts", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "article_pages": T.StructType([
        T.StructField("fetch_id", T.LongType()), T.StructField("url", T.StringType()),
        T.StructField("fetched_ts", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]),
    "news_store": T.StructType([
        T.StructField("ticker", T.StringType()), T.StructField("news_date", T.DateType()),
        T.StructField("language", T.StringType()), T.StructField("sourcecountry", T.StringType()),
        T.StructField("domain", T.StringType()), T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()), T.StructField("news_txt", T.StringType()),
        T.StructField("key", T.StringType()),
    ]),
    "trade_signals": T.StructType([
        T.StructField("strategy", T.StringType()), T.StructField("signal_date", T.DateType()),
        T.StructField("ticker", T.StringType()), T.StructField("signal", T.IntegerType()),
    ]),
    "strategy_report_rows": T.StructType([
        T.StructField("report_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
        T.StructField("metric", T.StringType()), T.StructField("value", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema (unknown names are read as stored)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                skip_empty: bool = False) -> bool:
    """Write ``df`` as a new table at ``path``; an existing table there is never replaced.

    Stages write new versions next to the old ones, so a failed run cannot
    destroy the last good table.  With ``skip_empty`` an input without rows
    writes nothing.  Returns whether it wrote.
    """
    if skip_empty and df.isEmpty():
        return False
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return True


def stream_table(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table read as a stream with its declared schema.

    ``path`` is a landing folder, or a single file; a single file is read by
    watching its folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_once(df: DataFrame, path: str) -> None:
    """Write one micro-batch's output to its own folder unless it is already committed.

    A batch replayed after a restart finds the ``_SUCCESS`` marker of its
    earlier attempt and leaves it as it is, so replays never delete anything.
    """
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return
    df.write.mode("append").parquet(path)
