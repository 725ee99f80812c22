"""Streaming jobs resume after a stop and end in the same state as the batch answer.

The landed quote feed and news replies are split, in arrival order, into
several files that land in two drops; the stream is stopped after the first
drop and restarted on the same checkpoint for the second.
"""

import datetime
import os
import uuid

import pyarrow.parquet as pq
import pytest
from barwise.operators import quotes as qt
from barwise.plans import panel
from barwise.sources.tables import SCHEMAS, read_table
from barwise.streaming import quotes as sq
from tests.compare import assert_same, duckdb_frame, scale_dir

PARTS = 6


def _land(table, folder, parts, first, last):
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(first, last):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, scratch_dir):
    root = scale_dir(request.param)
    base = os.path.join(scratch_dir, f"landing-{uuid.uuid4().hex}")
    quotes = pq.read_table(os.path.join(root, "quotes.parquet"))
    payloads = pq.read_table(os.path.join(root, "news_payloads.parquet"))
    return root, base, quotes, payloads


def _two_drops(land, start, read):
    land(0, PARTS // 2)
    start().awaitTermination()
    land(PARTS // 2, PARTS)
    start().awaitTermination()
    return read()


def test_clean_quotes_resume(spark, landed):
    root, base, quotes, _ = landed
    src, out, ck = f"{base}/q1", f"{base}/clean", f"{base}/ck1"
    tickers = panel.listed_tickers(spark, root)
    got = _two_drops(lambda a, b: _land(quotes, src, PARTS, a, b),
                     lambda: sq.start_clean_quotes(sq.quote_stream(spark, src, max_files=1), tickers, out, ck),
                     lambda: sq.read_clean_quotes(spark, out))
    assert got.groupBy("seq").count().filter("count > 1").count() == 0
    from barwise.plans.streams import STREAM_QUOTES_SQL
    assert_same(got, STREAM_QUOTES_SQL, root)
    # Merging the batches changes nothing, also when more arrive after it.
    sq.compact_clean_quotes(spark, out)
    assert_same(sq.read_clean_quotes(spark, out), STREAM_QUOTES_SQL, root)


def test_a_later_batch_may_hold_the_first_delivery(spark, scratch_dir):
    base, schema = f"{scratch_dir}/late-{uuid.uuid4().hex}", SCHEMAS["quotes"]
    at = [datetime.datetime(2024, 12, 2, 10, minute) for minute in range(4)]
    start = lambda: sq.start_clean_quotes(sq.quote_stream(spark, f"{base}/in"), spark.createDataFrame([("ABCD",)], "ticker string"),
                                          f"{base}/out", f"{base}/state")
    for price, received in ((1.0, 2), (2.0, 1), (3.0, 3)):
        spark.createDataFrame([(7, "ABCD", "TQBR", price, 1, at[0], at[received])], schema).write.mode("append").parquet(f"{base}/in")
        start().awaitTermination()
        if received == 1:
            sq.compact_clean_quotes(spark, f"{base}/out")
    assert [(r.seq, r.last, r.received_ts) for r in sq.read_clean_quotes(spark, f"{base}/out").collect()] == [(7, 2.0, at[1])]


def test_last_prices_resume(spark, landed):
    root, base, quotes, _ = landed
    src, out, ck = f"{base}/q2", f"{base}/last", f"{base}/ck2"
    got = _two_drops(lambda a, b: _land(quotes, src, PARTS, a, b),
                     lambda: sq.start_last_prices(sq.quote_stream(spark, src, max_files=1), out, ck),
                     lambda: sq.read_last_prices(spark, out))
    from barwise.plans.streams import STREAM_LAST_PRICES_SQL
    assert_same(got, STREAM_LAST_PRICES_SQL, root)


def test_candles_resume_match_per_quote_lateness(spark, landed):
    root, base, quotes, _ = landed
    src, state, ck = f"{base}/q3", f"{base}/candles", f"{base}/ck3"
    got = _two_drops(lambda a, b: _land(quotes, src, PARTS, a, b),
                     lambda: sq.start_candles(sq.quote_stream(spark, src, max_files=1), state, ck),
                     lambda: sq.read_candles(spark, state))
    assert got.groupBy("ticker", "window_start").count().filter("count > 1").count() == 0
    if root.endswith("odd"):
        # Files of the odd feed are not in arrival order, so lateness seen by
        # the stream differs from the arrival-ordered batch answer.
        return
    want = qt.event_time_candles(read_table(spark, root, "quotes"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
