"""Exact running totals over groups of any size, and over whole tables.

A window holds each of its groups in one task, so a product with a tenth of all
rows, or one ranking over everything, does not spread.  Here the rows are dealt
by range into parts, summed up within each part, and the totals of the parts
before are added.  Only the parts' totals, a few rows for each group, meet in a window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.session import stage


def _running(df: DataFrame, by: list[str], order: list[str], names: dict[str, str], total, join) -> DataFrame:
    parts = stage(df.repartitionByRange(*by, *order).withColumn("_part", F.spark_partition_id()), "running-parts")
    inside = Window.partitionBy("_part", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (parts.groupBy(*by, "_part").agg(*[total(value).alias(name) for name, value in names.items()])
              .select(*[F.col(c).alias(f"_of_{c}") for c in [*by, "_part"]],
                      *[total(name).over(earlier).alias(f"_before_{name}") for name in names]))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*by, "_part"]))
    return (parts.select("*", *[total(value).over(inside).alias(f"_inside_{name}") for name, value in names.items()])
            .join(before, same, "left")
            .select(*df.columns, *[join(f"_before_{name}", f"_inside_{name}").alias(name) for name in names]))


def running_sums(df: DataFrame, by: list[str], order: list[str], sums: dict[str, str]) -> DataFrame:
    """``df`` with a column for each of ``sums`` (new name: summed column): the sum up to and with the row.

    Rows follow each other by ``order`` within the groups of ``by`` (none: the whole table).  ``order`` must
    tell the rows of a group apart.  NULL adds nothing; NULL keys form a group.
    """
    zero = F.lit(0)
    return _running(df, by, order, sums, F.sum, lambda a, b: F.coalesce(F.col(a), zero) + F.coalesce(F.col(b), zero))


def running_maxima(df: DataFrame, by: list[str], order: list[str], maxima: dict[str, str]) -> DataFrame:
    """Like :func:`running_sums`, with the greatest value so far (NULL before the first)."""
    return _running(df, by, order, maxima, F.max, F.greatest)
