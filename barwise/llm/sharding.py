"""A uniform random shuffle into shards of exact sizes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Rows that one task permutes, and the most parts on either side of the exchange.
PART_ROWS, MOST_PARTS = 100_000, 4000


def exchange_matrix(sources: np.ndarray, targets: np.ndarray, seed: int) -> np.ndarray:
    """How many rows each source part sends to each target part of a uniform random permutation.

    Rows are drawn from the multivariate hypergeometric distribution, so both the
    row and the column sums are exact.
    """
    rng = np.random.default_rng(seed)
    left = np.array(targets, np.int64)
    matrix = np.zeros((len(sources), len(left)), np.int64)
    for i, size in enumerate(sources):
        # "marginals" needs time by the number of targets only.
        matrix[i] = rng.multivariate_hypergeometric(left, int(size), method="marginals")
        left -= matrix[i]
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal rows into ``shards`` shards whose sizes differ by at most one, every outcome equally likely.

    Rows are held in source parts by the hash of their values.  A matrix drawn on
    the driver, at most ``MOST_PARTS`` numbers square, fixes how many rows go from
    each part to each block of each shard.  Every part permutes its rows and deals
    them out by these counts, and every block permutes what it gets.  Returns
    ``row`` (a struct of the input columns), ``shard`` from 0 and ``slot``, the
    gapless place in the shard.  The same rows and seed give the same result, up to
    which of several equal rows stands where.
    """
    total = rows.count()
    parts = min(MOST_PARTS, -(-total // PART_ROWS) or 1)
    blocks = min(max(1, MOST_PARTS // shards), -(-total // (PART_ROWS * shards)) or 1)
    packed = rows.select(F.struct("*").alias("row"))
    packed = packed.withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(parts)).cast("int"))
    sources = np.zeros(parts, np.int64)
    for part, size in packed.groupBy("part").count().collect():
        sources[part] = size
    # Even shares by place: shard s of S takes the rows from s*n/S on, its blocks likewise.
    ends = np.arange(shards * blocks + 1, dtype=object) * total // (shards * blocks)
    bounds = np.array([total * s // shards for s in range(shards + 1)])
    ends[::blocks] = bounds
    targets = np.diff(ends).astype(np.int64)
    sent = np.cumsum(exchange_matrix(sources, targets, seed), axis=1)

    @pandas_udf("int")
    def block_of(part: pd.Series, place: pd.Series) -> pd.Series:
        found = np.zeros(len(part), np.int32)
        for number in part.unique():
            here = (part == number).to_numpy()
            found[here] = np.searchsorted(sent[number], place[here], side="right")
        return pd.Series(found)

    def shuffled(*by: str, turn: int):
        return F.row_number().over(Window.partitionBy(*by).orderBy(F.xxhash64(F.lit(seed), F.lit(turn), "row"))) - 1

    dealt = (packed.withColumn("place", shuffled("part", turn=1)).withColumn("block", block_of("part", "place"))
             .withColumn("place", shuffled("block", turn=2)))
    first = F.array(*(F.lit(int(ends[b] - bounds[b // blocks])) for b in range(shards * blocks)))
    return dealt.select("row", F.floor(F.col("block") / blocks).cast("int").alias("shard"),
                        (F.get(first, F.col("block")) + F.col("place")).cast("long").alias("slot"))
