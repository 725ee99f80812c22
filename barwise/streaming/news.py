"""Incremental news ingestion: each landed reply is parsed once and each article stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwise.functions.joins import broadcast_if_small
from barwise.operators import news as nw
from barwise.sources import news as src
from barwise.sources.tables import stream_table, write_once


def payload_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Landed news replies under ``source`` (a folder or one file) as a stream."""
    return stream_table(spark, source, "news_payloads", max_files)


def _same_article(left: DataFrame, right: DataFrame):
    return [left[c].eqNullSafe(right[c]) for c in nw.ARTICLE_ID]


def start_news(stream: DataFrame, store: DataFrame, added: str, checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Parse replies as they land and write the articles not yet stored to
    ``added/batch=<id>``.

    The store is ``store`` plus every written batch.  A batch's candidate ids
    are checked against the store with a semi join that ships only the batch's
    (size-checked) ids, then an anti join between the two small sides; a
    replayed batch finds its folder committed and reads only earlier batches,
    so nothing is added twice.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = nw.merge_store(store.limit(0), src.as_store_rows(src.parse_news_payloads(batch)))
        rows = rows.select(*src.STORE_COLUMNS).persist()
        try:
            known = store.select(*nw.ARTICLE_ID)
            earlier = _earlier_batches(spark, added, batch_id)
            if earlier is not None:
                known = known.unionByName(earlier.select(*nw.ARTICLE_ID))
            ids = broadcast_if_small(rows.select(*nw.ARTICLE_ID).alias("i"))
            k = known.alias("k")
            hits = k.join(ids, _same_article(k, ids), "left_semi")
            fresh = rows.join(hits, _same_article(rows, hits), "left_anti")
            write_once(fresh, f"{added}/batch={batch_id}")
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _earlier_batches(spark: SparkSession, added: str, batch_id: int) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(added)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    written = spark.read.parquet(added)
    return written.filter(F.col("batch") < batch_id).drop("batch")


def read_store(store: DataFrame, added: str) -> DataFrame:
    """The current store: the initial table plus every added batch, one row per article."""
    spark = store.sparkSession
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(added)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        new_rows = store.limit(0)
    else:
        new_rows = spark.read.parquet(added).drop("batch")
    return nw.merge_store(store, new_rows).select(*src.STORE_COLUMNS)
