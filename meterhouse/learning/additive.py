"""Regression on a few categorical features, with one weight per category, however rare.

Billing rows are pre-aggregated into *cells*, one per feature combination, so the solver never
iterates over raw rows. A model is an ordinary DataFrame of ``term`` and ``weight`` that can be
inspected, stored and joined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
)

from meterhouse.session import create_local_dataframe

MODEL_COLUMNS = {"term": "string", "weight": "double"}

_INTERCEPT = "intercept"
# L2 regularization strength, in rows. Shrinking weights to 0 keeps rare categories near the mean.
_PRIOR_ROWS = 1.0
_CELLS_PER_TASK = 500_000
_SOLVER_PARAMS = {
    "weightCol": "rows",
    "standardization": False,
    "maxIter": 300,
    "tol": 1e-9,
}


def _term(name: str) -> Column:
    """Encode a feature value as a term such as ``region=north``. Nulls stay null."""
    return concat(lit(f"{name}="), name)


def fit(cells: DataFrame, features: Sequence[str], family: str) -> DataFrame:
    """Fit a generalized linear model with L-BFGS, whose memory is linear in the number of weights.

    Args:
        cells: One row per feature combination, with its row count (``rows``) and mean ``label``.
            It is scanned several times, so it should be materialized.
        family: ``gaussian`` for any label, or ``binomial`` for rates strictly between 0 and 1.
    """
    spark = cells.sparkSession
    num_rows, num_cells = cells.agg(F.sum("rows"), count("*")).first()
    if not num_rows:
        return create_local_dataframe(spark, [(_INTERCEPT, 0.0)], MODEL_COLUMNS)
    terms = array_compact(array(*map(_term, features)))
    # Deterministic partitioning and sorting fix the summation order, making the fit reproducible.
    train_df = (
        cells.repartition(math.ceil(num_cells / _CELLS_PER_TASK), *features)
        .sortWithinPartitions(*features)
        .select(F.round("label", 10).alias("label"), "rows", terms.alias("terms"))
    )
    distinct_terms = (
        train_df.select(explode("terms")).distinct().toArrow()[0].to_pylist()
    )
    # The solver needs at least one feature, so include the intercept as a term that no row has.
    vocabulary = [_INTERCEPT, *sorted(distinct_terms)]
    encoder = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features")
    if family == "binomial":
        outcomes_expr = (
            "stack(2, 1D, rows * label, 0D, rows * (1 - label)) AS (label, rows)"
        )
        train_df = train_df.selectExpr("terms", outcomes_expr)
        estimator = LogisticRegression(
            regParam=_PRIOR_ROWS / num_rows, **_SOLVER_PARAMS
        )
    else:
        estimator = LinearRegression(
            regParam=_PRIOR_ROWS / num_rows, solver="l-bfgs", **_SOLVER_PARAMS
        )
    model = estimator.fit(encoder.transform(train_df))
    weights = [model.intercept, *model.coefficients.toArray()[1:]]
    return create_local_dataframe(
        spark, zip(vocabulary, (round(float(w), 7) for w in weights)), MODEL_COLUMNS
    )


def with_score(df: DataFrame, features: Sequence[str], model: DataFrame) -> DataFrame:
    """Add the linear predictor as ``score``. Null or unseen values get weight 0, the average."""
    intercept = model.filter(col("term") == _INTERCEPT).select("weight").scalar()
    df = df.withColumn("score", intercept)
    for feature in features:
        df = (
            df.join(model, _term(feature) == col("term"), "left")
            .withColumn("score", col("score") + coalesce("weight", lit(0.0)))
            .drop(*MODEL_COLUMNS)
        )
    return df
