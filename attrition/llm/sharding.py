"""A uniform shuffle into shards of exact sizes, by a random matrix of partition-to-shard counts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm.common import number_rows, slice_of, slices

def count_chances(good: int, bad: int, draws: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of ``draws`` rows, taken from ``good + bad`` without return, may be good, and how likely each count is.

    Each chance follows from the one before it. Counts over twelve standard
    deviations from the mean are left out: their chance is lost in rounding.
    """
    total = good + bad
    mean = draws * (good / total)
    spread = (mean * (bad / total) * ((total - draws) / max(total - 1, 1))) ** 0.5
    low = max(0, draws - bad, int(mean - 12 * spread) - 12)
    high = min(good, draws, int(mean + 12 * spread) + 12)
    counts = np.arange(low, high + 1)
    k = counts[:-1].astype(float)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    logs = np.r_[0.0, np.cumsum(steps)]
    chances = np.exp(logs - logs.max())
    return counts, chances / chances.sum()


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows, taken from ``good + bad`` without return, are good."""
    if not good or not draws:
        return 0
    counts, chances = count_chances(good, bad, draws)
    at = np.searchsorted(np.cumsum(chances), rng.random(), side="right")
    return int(counts[min(at, len(counts) - 1)])


def communication_matrix(partition_rows: list[int], shard_rows: list[int], seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard in a uniform shuffle.

    A row of the result sums to the partition's rows and a column to the
    shard's; the law is that of the counts when all rows are permuted at once.
    """
    rng = np.random.default_rng(seed)
    room = list(shard_rows)
    matrix = np.zeros((len(partition_rows), len(shard_rows)), dtype=np.int64)
    for p, rows in enumerate(partition_rows):
        rest = sum(room)
        for s, free in enumerate(room):
            rest -= free
            sent = draw_hypergeometric(rng, free, rest, rows)
            matrix[p, s] = sent
            rows -= sent
            room[s] = free - sent
    return matrix


def shuffle_into_shards(docs: DataFrame, doc_id: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``: a random order of all rows, cut into shards whose sizes differ by one at most.

    Rows belong to partitions by a hash of their id. The driver learns only
    the partitions' row counts and draws how many rows each sends to each
    shard. A partition permutes its rows and deals them out by these counts;
    a shard permutes what it received, which gives the slots, from 0 without a
    gap. Every order of the rows is equally likely, and the same ids and seed
    give the same order. Rows that repeat an id count each; an empty table
    gives an empty result. Columns named ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    count = slices(spark)
    keyed = docs.withColumn("_first", F.xxhash64(F.lit(seed), F.lit("deal"), F.col(doc_id))).withColumn(
        "_part", slice_of(F.xxhash64(F.lit(seed), F.lit("part"), F.col(doc_id)), count)
    )
    sizes = dict(keyed.groupBy("_part").count().collect())
    parts = sorted(sizes)
    total = sum(sizes.values())
    wanted = [total // shards + (s < total % shards) for s in range(shards)]
    ends = np.cumsum(communication_matrix([sizes[p] for p in parts], wanted, seed), axis=1)
    table = spark.createDataFrame(
        [(p, e) for p, e in zip(parts, ends.tolist(), strict=True)], "_part int, _ends array<long>"
    )
    dealt = (
        keyed.withColumn("_rank", F.row_number().over(Window.partitionBy("_part").orderBy("_first")) - 1)
        .join(table, "_part")
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end <= F.col("_rank"))))
        .withColumn("_second", F.xxhash64(F.lit(seed), F.lit("place"), F.col(doc_id)))
    )
    return number_rows(dealt, "shard", "_second", "slot").drop("_part", "_first", "_rank", "_ends", "_second")
