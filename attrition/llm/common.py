"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.session import run_folder

#: White space between words; every other character belongs to a word.
SPACE = " \t\n\x0b\f\r"
SPACE_RUN = "[\\x20\\x09-\\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body).getItem(0)


def whole_text(text: Column) -> Column:
    """The text, or the empty text where it is null."""
    return F.coalesce(text, F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array where it has none."""
    inner = F.trim(whole_text(text), F.lit(SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE_RUN))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps read the file instead of computing the rows again, a lost
    executor costs a read, and the optimiser knows the table's true size.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(spark: SparkSession) -> int:
    """How many parts a hot group is cut into: it follows the cluster's shuffle width."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_of(key: Column, count: int) -> Column:
    """The part, from 0, of a row with a uniform 64-bit ``key``, so that parts are in the order of keys."""
    return F.floor((F.shiftright(key, 32) + F.lit(2**31)) * F.lit(count) / F.lit(2**32)).cast("int")


def number_rows(df: DataFrame, group: str, key: str, into: str) -> DataFrame:
    """Add each row's position, from 0, in its group in the order of ``key``, a uniform 64-bit hash.

    Groups are cut into slices by the key, so that no group has to fit one
    task: each row is numbered in its slice, and the slice starts where the
    earlier ones end. ``df`` is read twice and has to give the same rows.
    """
    count = slices(df.sparkSession)
    sliced = df.withColumn("_slice", slice_of(F.col(key), count))
    ahead = Window.partitionBy(group).orderBy("_slice")
    starts = (
        sliced.groupBy(group, "_slice")
        .agg(F.count("*").alias("_rows"))
        .select(group, "_slice", (F.sum("_rows").over(ahead) - F.col("_rows")).alias("_start"))
    )
    within = Window.partitionBy(group, "_slice").orderBy(key)
    return (
        sliced.withColumn("_place", F.row_number().over(within) - 1)
        .join(starts, [group, "_slice"])
        .withColumn(into, F.col("_start") + F.col("_place"))
        .drop("_slice", "_start", "_place")
    )
