"""Clusters customers with similar insurance holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from covermart.models.kmeans import fit_kmeans
from covermart.operators.copies import collapse
from covermart.sources.scratch import ScratchSpace, store

SEGMENTS = 5
HOLDINGS = (
    "c_active_ins",
    "sum_payment_year_ins",
    "c_risk_life_ins",
    "c_invest_life_ins",
)


def segment_customers(
    history: DataFrame, month_id: int, num_segments: int = SEGMENTS
) -> DataFrame:
    """Return the ``segment`` and ``distance`` to its centroid for each customer stored for ``month_id``.

    Holdings are log-transformed and standardised. Customers with identical holdings, such as all those
    with none, are clustered as one weighted point. Segments are numbered by ascending policy count.
    """
    log_exprs = (f"ln(1 + double(greatest({name}, 0))) AS {name}" for name in HOLDINGS)
    holdings = history.filter(col("month_id") == month_id).selectExpr(
        "customerid", *log_exprs
    )
    customers = _standardize(store(holdings.distinct(), "holdings"))
    with ScratchSpace(history.sparkSession) as scratch:
        points = scratch.store(collapse(customers.select(*HOLDINGS)), "points")
        model = fit_kmeans(points, HOLDINGS, num_segments)
    return customers.select(
        "customerid",
        model.segment().alias("segment"),
        model.distance().alias("distance"),
    )


def _standardize(customers: DataFrame) -> DataFrame:
    stats = customers.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in HOLDINGS)
    ).first()
    scaled_exprs = (
        f"({name} - {mean!r}D) / {stddev!r}D AS {name}" if stddev else f"0D AS {name}"
        for name, (mean, stddev) in zip(HOLDINGS, stats)
    )
    return customers.selectExpr("customerid", *scaled_exprs)
