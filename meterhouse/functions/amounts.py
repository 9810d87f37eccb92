"""Amounts. The source writes consumption as negative ``credit_usage``; reports show *credits*."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def credits() -> Column:
    """The negated ``credit_usage``: positive for consumption, negative for a refund."""
    return lit(0.0) - col("credit_usage")


def has_finite_amount() -> Column:
    """Whether ``credit_usage`` is a real number. NaN sorts above infinity, so it is out too."""
    return (col("credit_usage") > float("-inf")) & (col("credit_usage") < float("inf"))


def sum_where(condition: Column, amount: Column) -> Column:
    """The sum of the amounts that meet a condition, 0 if there are none."""
    return coalesce(F.sum(when(condition, amount)), lit(0))
