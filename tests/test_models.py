"""Test model performance on held-out months, absence of data leakage, and clustering quality."""

import shutil

import numpy as np
import pandas as pd
import pytest

from covermart.models import queries
from covermart.models.kmeans import fit_kmeans
from covermart.models.segments import HOLDINGS, segment_customers
from covermart.plain_sql import build_statement
from tests.support import Tables, connect_duckdb, make_df


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


def to_indexed_pandas(df) -> pd.DataFrame:
    return df.toPandas().set_index(df.columns[0], verify_integrity=True).sort_index()


def copy_tables_with_overrides(source_dir: str, target_dir, **overrides: str) -> str:
    """Copy the source tables, replacing each table in ``overrides`` with the result of its SQL query."""
    shutil.copytree(
        source_dir,
        target_dir,
        ignore=shutil.ignore_patterns(*(f"{name}.*" for name in overrides)),
    )
    target_dir.chmod(0o755)
    for name, sql in overrides.items():
        connect_duckdb(source_dir).execute(
            f"COPY ({sql}) TO '{target_dir}/{name}.parquet'"
        )
    return str(target_dir)


def assert_beats_baseline(
    predictions: pd.DataFrame, ground_truth: pd.DataFrame
) -> None:
    labels = predictions.iloc[:, 1]
    assert labels.to_dict() == ground_truth.outcome.to_dict()
    assert predictions.score.between(0, 1).all()
    assert compute_auc(predictions.score, labels) > compute_auc(
        ground_truth.baseline, ground_truth.outcome
    )
    assert 0.5 < predictions.score.mean() / labels.mean() < 2


@pytest.fixture(scope="module")
def lapses(spark, medium):
    return to_indexed_pandas(queries.lapse_propensity(spark, medium))


@pytest.fixture(scope="module")
def arrears(spark, medium):
    return to_indexed_pandas(queries.arrears_propensity(spark, medium))


def test_lapse_scores_beat_reminder_count_baseline(medium, lapses):
    ground_truth = connect_duckdb(medium).sql(f"""
        SELECT cont_id,
               max((SELECT count(*) FROM ({build_statement("dated_reminders")})
                    WHERE cpz = cont_acct AND load_dt <= insert_dt AND insert_dt - printed BETWEEN 0 AND 89))
                   AS baseline,
               (cont_id IN (SELECT cont_id FROM contract_version WHERE meas_cd = 8016
                            AND cont_dt_actl_dt BETWEEN '2025-05-01' AND '2025-06-30'))::INT AS outcome
        FROM ({build_statement("staged_contracts")})
        WHERE active = 1 AND dt_canceled_ins IS NULL AND dt_start_ins <= insert_dt AND insert_dt < dt_end_ins
        GROUP BY cont_id
        """)
    assert_beats_baseline(lapses, ground_truth.df().set_index("cont_id"))


def test_lapse_scores_do_not_leak_future_data(spark, medium, lapses, tmp_path):
    as_of_versions_sql = """SELECT * REPLACE (if(end_dt > '2025-04-30', DATE '2999-12-31', end_dt) AS end_dt)
                        FROM {} WHERE (start_dt > '2025-04-30') IS NOT TRUE"""
    as_of_date_filter = " AND (cont_dt_actl_dt > '2025-04-30') IS NOT TRUE"
    source_dir = copy_tables_with_overrides(
        medium,
        tmp_path / "known",
        party_version=as_of_versions_sql.format("party_version"),
        contract_version=as_of_versions_sql.format("contract_version")
        + as_of_date_filter,
        reminder="SELECT * FROM reminder WHERE load_dt <= '2025-04-30'",
        claim="SELECT * FROM claim WHERE load_dt <= '2025-04-30'",
    )
    as_of_predictions = to_indexed_pandas(queries.lapse_propensity(spark, source_dir))
    assert as_of_predictions.lapsed.sum() == 0
    pd.testing.assert_series_equal(
        as_of_predictions.score, lapses.score, rtol=0, atol=1e-9
    )


def test_arrears_scores_beat_months_in_arrears_baseline(medium, arrears):
    ground_truth = connect_duckdb(medium).sql(f"""
        SELECT customerid, count(*) FILTER (i_owed_ins_m = 1 AND month_id <= 202502) AS baseline,
               count(*) FILTER (i_owed_ins_m = 1 AND month_id = 202503) AS outcome
        FROM ({build_statement("stored_months")}) GROUP BY customerid HAVING bool_or(month_id = 202502)
        """)
    assert_beats_baseline(arrears, ground_truth.df().set_index("customerid"))


def test_arrears_scores_do_not_leak_target_month(spark, medium, arrears, tmp_path):
    prior_months_sql = "SELECT * FROM customer_snapshot WHERE month_id < 202503"
    source_dir = copy_tables_with_overrides(
        medium, tmp_path / "known", customer_snapshot=prior_months_sql
    )
    as_of_predictions = to_indexed_pandas(queries.arrears_propensity(spark, source_dir))
    assert as_of_predictions.owed_next.sum() == 0
    pd.testing.assert_series_equal(
        as_of_predictions.score, arrears.score, rtol=0, atol=1e-9
    )


def compute_min_kmeans_cost(points: np.ndarray, num_runs: int = 40) -> float:
    """Return the lowest sum of squared distances over ``num_runs`` runs of k-means++ with k=5."""
    rng, costs = np.random.default_rng(0), []

    def squared_distances(centroids):
        return ((points[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)

    for _ in range(num_runs):
        centroids = [rng.choice(points)]
        while len(centroids) < 5:
            min_sq_distances = squared_distances(centroids).min(axis=1)
            centroids.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        for _ in range(20):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        costs.append(squared_distances(centroids).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("tables", ["medium", "tangled"])
def test_segments_have_low_kmeans_cost_and_exact_centroid_distances(
    request, spark, tables
):
    source_dir = request.getfixturevalue(tables)
    snapshot = (
        connect_duckdb(source_dir)
        .sql(build_statement("stored_months"))
        .df()
        .query("month_id == 202503")
    )
    holdings = (
        snapshot.set_index("customerid").sort_index()[list(HOLDINGS)].astype(float)
    )
    log_holdings = np.log1p(holdings.fillna(0).clip(lower=0))
    points = (log_holdings - log_holdings.mean()) / log_holdings.std(ddof=0)
    result = to_indexed_pandas(queries.customer_segments(spark, source_dir))
    assert list(result.index) == list(points.index) and set(result.segment) == set(
        range(5)
    )

    centroids = points.groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    expected_distances = distances[range(len(points)), result.segment]
    assert result.distance.to_numpy() == pytest.approx(expected_distances, abs=1e-9)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.99
    assert (result.distance**2).sum() <= 1.5 * compute_min_kmeans_cost(
        points.to_numpy()
    )


def test_weighted_kmeans_assigns_centroid_to_distant_low_weight_cluster(spark):
    rng = np.random.default_rng(1)
    high_weight_points = rng.uniform(0, 12, size=(4_000, 2))
    low_weight_points = rng.uniform(0, 12, size=(3_000, 2)) - 60
    rows = [(*point, 3) for point in high_weight_points.tolist()] + [
        (*point, 1) for point in low_weight_points.tolist()
    ]
    points_df = (
        spark.createDataFrame(pd.DataFrame(rows, columns=["x", "y", "copies"]))
        .coalesce(2)
        .cache()
    )
    centroids = np.array(fit_kmeans(points_df, ["x", "y"], 5).means)
    expanded_points = np.vstack([high_weight_points] * 3 + [low_weight_points])
    cost = ((expanded_points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()
    assert (centroids[:, 0] < 0).sum() == 1 and cost <= 1.05 * compute_min_kmeans_cost(
        expanded_points
    )
    with pytest.raises(RuntimeError, match="not settled"):
        fit_kmeans(points_df, ["x", "y"], 5, max_steps=1)


@pytest.mark.parametrize(
    "premiums",
    [
        [5] * 3,
        [0, None, -4, 9],
        [0, 1, 1.01, 1.02, 10**9],
        [0, 1, 1.01, 1.02, 1.03, 10**9],
    ],
)
def test_segment_count_equals_distinct_point_count_up_to_k(spark, premiums):
    rows = [
        (202503, customer_id, 1, premium, None, 0)
        for customer_id, premium in enumerate(premiums)
    ]
    column_types = dict.fromkeys(HOLDINGS, "decimal(18,2)")
    history_df = make_df(
        spark, rows, month_id="int", customerid="bigint", **column_types
    )
    distinct_count = len({max(premium or 0, 0) for premium in premiums})
    assert set(to_indexed_pandas(segment_customers(history_df, 202503)).segment) == set(
        range(min(distinct_count, 5))
    )


@pytest.mark.parametrize(
    "query", [queries.lapse_propensity, queries.arrears_propensity]
)
def test_scores_are_valid_probabilities_on_edge_case_data(spark, tangled, query):
    scores = to_indexed_pandas(query(spark, tangled)).score
    assert len(scores) > 0 and scores.between(0, 1).all()


@pytest.mark.parametrize(
    "query",
    [queries.lapse_propensity, queries.arrears_propensity, queries.customer_segments],
)
def test_empty_sources_return_no_rows(spark, tmp_path, query):
    assert query(spark, Tables().write(tmp_path)).collect() == []
