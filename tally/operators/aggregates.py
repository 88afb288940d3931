"""Counts and means with the exact semantics of the batch averaging jobs.

All aggregates here are declared with built-in functions, so Spark computes
partial results per task and merges them after one shuffle (or, for global
aggregates, in a single final task that sees one row per task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def wide_sum(value: Column) -> Column:
    """Exact sum of 64-bit values as DECIMAL(38, 0), NULL when there are none.

    The upper and lower 32 bits are summed apart as longs, which is as fast as
    a plain sum and cannot overflow on the way, whatever the order of rows."""
    value = value.cast("bigint")
    high, low = F.sum(F.shiftright(value, 32)), F.sum(value.bitwiseAND(F.lit((1 << 32) - 1)))
    return (high.cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + low).cast("decimal(38,0)")


def to_long(total: Column) -> Column:
    """A wide total as BIGINT; raises if it is out of range, whatever the
    session's ANSI setting."""
    narrow = total.try_cast("bigint")
    return F.when(narrow.isNull() & total.isNotNull(), F.raise_error(F.lit("64-bit sum overflow"))).otherwise(narrow).cast("bigint")


def checked_sum(value: Column) -> Column:
    """64-bit sum of the non-null values that raises only if the sum itself is
    out of range. NULL when there are no values."""
    return to_long(wide_sum(value))


def count_rows(df: DataFrame) -> DataFrame:
    """One row ``n``: the number of rows, duplicates and all-null rows included."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def float32_mean(total: Column, n: Column) -> Column:
    """``total`` and ``n`` each rounded to 32-bit float, then divided, as FLOAT.

    Dividing the two floats in double precision and rounding once to float
    gives the correctly rounded float quotient. NaN when ``n`` is 0.
    """
    quotient = total.cast("float").cast("double") / n.cast("float").cast("double")
    return F.when(n == 0, F.lit(float("nan")).cast("float")).otherwise(quotient.cast("float"))


def mean_global(df: DataFrame, value_col: str) -> DataFrame:
    """One row ``n, total, mean``: non-null count, 64-bit sum and float mean.

    Nulls are left out; with no values ``n`` and ``total`` are 0 and ``mean``
    is NaN. The sum is 64-bit and overflow raises.
    """
    sums = df.agg(
        F.count(value_col).alias("n"),
        F.coalesce(checked_sum(F.col(value_col)), F.lit(0).cast("bigint")).alias("total"),
    )
    return sums.select("n", "total", float32_mean(F.col("total"), F.col("n")).alias("mean"))


def mean_by_key(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Per key: ``n`` non-null values, 64-bit ``total`` and truncating ``mean``.

    Keys compare byte for byte; NULL keys form one group. A key whose values
    are all NULL has ``n`` 0, ``total`` 0 and a NULL mean.
    """
    sums = df.groupBy(*key_cols).agg(
        F.count(value_col).alias("n"),
        F.coalesce(checked_sum(F.col(value_col)), F.lit(0).cast("bigint")).alias("total"),
    )
    return sums.withColumn("mean", int_mean(F.col("total"), F.col("n")))


def int_mean(total: Column, n: Column) -> Column:
    """``total div n``, the integer quotient truncated toward zero
    (``-7 div 2 = -3``); NULL when ``n`` is 0."""
    return F.when(n != 0, F.call_function("div", total.cast("bigint"), n.cast("bigint")))


def middle_sums(rows: DataFrame, key: str, value: str, bits: int = 17) -> DataFrame:
    """``key, middle``: the sum of the two middle values of each key in ascending
    order, which is twice the exact median (an odd number's middle value counts twice).

    The median is found by radix selection: values are counted by all but their
    last ``bits`` bits, and then, for the one or two cells that hold the middle,
    value by value. Counting shrinks a hot key to its cells before the shuffle, so no
    task sorts a key's rows. ``key`` has no nulls; values up to twice ``bits`` long
    have at most ``2 ** bits`` cells."""
    cell = F.shiftright(value, bits).alias("cell")

    def holding(counts: DataFrame, group: list[str], order: str) -> tuple[DataFrame, Column, Column]:
        window = Window.partitionBy(*group)
        upto = F.sum("n").over(window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return counts.withColumn("upto", upto), F.col("upto") - F.col("n"), F.sum("n").over(window)

    cells, before, total = holding(rows.groupBy(key, cell).agg(F.count(F.lit(1)).alias("n")), [key], "cell")
    ranks = F.array(F.expr("(total + 1) div 2"), F.expr("total div 2 + 1"))
    wanted = cells.withColumn("total", total).select(key, "cell", "upto", "n", F.explode(ranks).alias("rank")).where(
        (F.col("rank") > before) & (F.col("rank") <= F.col("upto"))
    ).select(key, "cell", (F.col("rank") - before).alias("rank"))
    near = rows.select(key, cell, value).join(wanted.select(key, "cell").distinct(), [key, "cell"], "left_semi")
    values, before, _ = holding(near.groupBy(key, "cell", value).agg(F.count(F.lit(1)).alias("n")), [key, "cell"], value)
    found = values.join(wanted, [key, "cell"]).where((F.col("rank") > before) & (F.col("rank") <= F.col("upto")))
    return found.groupBy(key).agg(F.sum(value).alias("middle"))
