"""Streaming quote jobs: clean quote table, latest prices and event-time candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barwise.functions.joins import broadcast_if_small
from barwise.operators import quotes as qt
from barwise.sources.tables import path_exists, stream_table, write_once
from barwise.sources.versions import newest_version, publish

MAIN_BOARD = "TQBR"
CLEAN_COLUMNS = ["seq", "ticker", "last", "volume", "ts", "received_ts"]


def quote_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Landed quote files under ``source`` (a folder or one file) as a stream."""
    return stream_table(spark, source, "quotes", max_files)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- clean quotes

def start_clean_quotes(stream: DataFrame, tickers: DataFrame, sink: str, checkpoint: str,
                       board: str = MAIN_BOARD, available_now: bool = True) -> StreamingQuery:
    """Append subscribed main-board quotes to ``sink``, one row per ``seq``.

    Every micro-batch adds the earliest delivery of each ``seq`` it holds as
    ``batch=<id>``; a batch replayed after a restart finds itself committed.  A
    redelivery in a later batch may still have been received earlier, so readers
    choose among the deliveries; ``compact_clean_quotes`` does it for good.
    """
    subscribed = broadcast_if_small(tickers.select("ticker").distinct())
    wanted = stream.filter(F.col("class_code") == board).join(subscribed, "ticker", "left_semi")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_once(qt.first_delivery(batch.select(*CLEAN_COLUMNS)), f"{sink}/batch={batch_id}")

    writer = wanted.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def _merged_store(sink: str) -> str:
    return f"{sink.rstrip('/')}-merged"


def _deliveries(spark: SparkSession, sink: str) -> DataFrame:
    """The newest merged quotes and all batches after them, with the ``batch`` they came by."""
    batches = spark.read.parquet(sink).select(*CLEAN_COLUMNS, F.col("batch").cast("long"))
    merged = newest_version(spark, _merged_store(sink))
    if merged is None:
        return batches
    merged = spark.read.parquet(merged)
    last = merged.agg(F.max("batch")).first()[0]
    return merged.unionByName(batches.where(F.col("batch") > (-1 if last is None else last)))


def read_clean_quotes(spark: SparkSession, sink: str) -> DataFrame:
    """One row per ``seq``, the delivery received first."""
    return qt.first_delivery(_deliveries(spark, sink).select(*CLEAN_COLUMNS))


def compact_clean_quotes(spark: SparkSession, sink: str) -> str:
    """Write the merged quotes as a new version, so that readers need only later batches besides it."""
    found = _deliveries(spark, sink)
    last = found.agg(F.max("batch")).first()[0]
    return publish(qt.first_delivery(found.select(*CLEAN_COLUMNS)).withColumn("batch", F.lit(last).cast("long")), _merged_store(sink))


# ---------------------------------------------------------------- latest prices

def start_last_prices(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest price per ticker by ``(ts, seq)`` in keyed state.

    The state holds one row per ticker; each micro-batch writes the whole
    (small) table as version ``batch=<id>``; a replayed batch finds its version
    already committed, and readers take the newest one.
    """
    order = F.struct("ts", "seq")
    latest = (qt.priced(stream).groupBy("ticker")
              .agg(F.max_by("last", order).alias("last"), F.max(order).alias("k"))
              .select("ticker", "last", F.col("k.ts").alias("ts"), F.col("k.seq").alias("seq")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{sink}/batch={batch_id}")

    writer = (latest.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def read_last_prices(spark: SparkSession, sink: str) -> DataFrame:
    versions = spark.read.parquet(sink)
    newest = versions.agg(F.max("batch")).collect()[0][0]
    return versions.filter(F.col("batch") == newest).select("ticker", "last", "ts", "seq")


# ---------------------------------------------------------------- event-time candles

def start_candles(stream: DataFrame, state: str, checkpoint: str, frame: str | int = "1m",
                  lateness_seconds: int = 600, available_now: bool = True) -> StreamingQuery:
    """Minute (or coarser) candles in event time with a lateness bound.

    A quote is dropped when, at its arrival, the highest ``ts`` seen so far
    minus ``lateness`` has reached its window end; the rule is applied per
    quote in arrival order, not per micro-batch.  State kept under ``state``:

    * ``open/batch=<id>`` - on-time quotes of windows still open,
    * ``clock/batch=<id>`` - the highest ``ts`` seen,
    * ``closed/batch=<id>`` - candles of windows closed by that batch.

    Each batch reads version ``id - 1`` and writes version ``id`` once; a replay
    after a restart finds version ``id`` committed and leaves it.
    """
    spark = stream.sparkSession
    seconds = qt.frame_seconds(frame)
    lateness_us = lateness_seconds * 1_000_000

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        prev = batch_id - 1
        if prev >= 0 and path_exists(spark, f"{state}/clock/batch={prev}"):
            open_q = spark.read.parquet(f"{state}/open/batch={prev}")
            prior_max = spark.read.parquet(f"{state}/clock/batch={prev}").collect()[0]["max_ts"]
        else:
            open_q = spark.createDataFrame([], T.StructType(batch.schema.fields + [T.StructField("window_end_us", T.LongType())]))
            prior_max = None
        fresh = qt.first_delivery(qt.priced(batch)).join(open_q.select("seq"), "seq", "left_anti")
        flagged = qt.late_quotes(fresh, seconds, lateness_seconds, prior_max).persist()
        try:
            batch_max = flagged.agg(F.max("ts")).collect()[0][0]
            new_max = max([t for t in (prior_max, batch_max) if t is not None], default=None)
            on_time = (flagged.filter(~F.col("late")).drop("late")
                       .withColumn("window_end_us", F.unix_micros(qt.window_start(F.col("ts"), seconds))
                                   + F.lit(seconds * 1_000_000)))
            pool = open_q.unionByName(on_time)
            if new_max is not None:
                cut = F.unix_micros(F.lit(new_max).cast("timestamp")) - F.lit(lateness_us)
                closed = pool.filter(F.col("window_end_us") <= cut)
                still_open = pool.filter(F.col("window_end_us") > cut)
            else:
                closed, still_open = pool.limit(0), pool
            write_once(qt.finish_candles(qt.candle_partials(closed, seconds)), f"{state}/closed/batch={batch_id}")
            write_once(still_open, f"{state}/open/batch={batch_id}")
            write_once(spark.createDataFrame([(new_max,)], "max_ts timestamp"), f"{state}/clock/batch={batch_id}")
        finally:
            flagged.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_candles(spark: SparkSession, state: str, frame: str | int = "1m", final: bool = True) -> DataFrame:
    """Emitted candles; with ``final`` the windows still open are closed too (end of stream)."""
    seconds = qt.frame_seconds(frame)
    closed = spark.read.parquet(f"{state}/closed").drop("batch")
    if not final:
        return closed
    clocks = spark.read.parquet(f"{state}/clock")
    newest = clocks.agg(F.max("batch")).collect()[0][0]
    open_q = spark.read.parquet(f"{state}/open/batch={newest}")
    return closed.unionByName(qt.finish_candles(qt.candle_partials(open_q, seconds)))
