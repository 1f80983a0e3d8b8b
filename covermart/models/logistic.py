"""Logistic regression for rare outcomes, fitted with Spark ML and applied as a plain SQL expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from covermart.operators.copies import COPIES, collapse
from covermart.sources.scratch import ScratchSpace

# L2 (ridge) penalty, as the precision of a normal prior on each coefficient. Its effect fades with more data.
PRIOR_PRECISION = 1.0


@dataclass(frozen=True)
class Scorecard:
    """A fitted model: the intercept and the coefficients, keyed by each feature's SQL expression."""

    intercept: float
    coefficients: Mapping[str, float]

    def probability(self) -> Column:
        """Return the predicted probability. Requires the columns referenced by the feature expressions."""
        terms = (
            f"{weight!r}D * {_double_or_zero(sql)}"
            for sql, weight in self.coefficients.items()
        )
        return expr(f"1 / (1 + exp(-({self.intercept!r}D + {' + '.join(terms)})))")


def _double_or_zero(sql: str) -> str:
    return f"coalesce(double({sql}), 0D)"


def fit_scorecard(
    training_df: DataFrame, features: Mapping[str, str], label_col: str
) -> Scorecard:
    """Fit a model of the 0/1 column ``label_col`` on named SQL ``features``, treating null features as 0.

    Duplicate examples are collapsed into weighted rows first. Flag and count features yield few distinct
    rows, so the optimiser iterates over those and the full training set is scanned only once.
    """
    spark = training_df.sparkSession
    feature_exprs = (
        f"{_double_or_zero(sql)} AS {name}" for name, sql in features.items()
    )
    examples = training_df.selectExpr(*feature_exprs, f"{label_col} AS label")
    # One all-zero example per class keeps the fit defined when the data is empty or has only one class.
    synthetic = spark.range(2, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in features), "id AS label"
    )
    with ScratchSpace(spark) as scratch:
        weighted = scratch.store(collapse(examples.unionByName(synthetic)), "examples")
        num_examples = weighted.agg(F.sum(COPIES)).first()[0]
        estimator = LogisticRegression(
            weightCol=COPIES,
            regParam=PRIOR_PRECISION / num_examples,
            standardization=False,
        )
        model = estimator.fit(
            weighted.withColumn("features", array_to_vector(array(*features)))
        )
    weights = model.coefficients.toArray().tolist()
    return Scorecard(float(model.intercept), dict(zip(features.values(), weights)))
