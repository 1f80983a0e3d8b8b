"""Plain SQL equivalents of the backfill and restatement jobs, which build features more than once."""

from __future__ import annotations

from covermart.period import DEFAULT_PERIOD, Period, month_end, month_span
from covermart.plain_sql import build_statement


def _consecutive_months_sql(first_month: int, last_month: int) -> str:
    ctes = []
    history_queries = [
        f"SELECT * FROM ({build_statement('stored_months')}) WHERE month_id < {first_month}"
    ]
    for month in month_span(first_month, last_month):
        overrides = {"stored_months": " UNION ALL BY NAME ".join(history_queries)}
        features_sql = build_statement(
            "customer_features", Period.ending(month_end(month)), overrides
        )
        ctes.append(f"month_{month} AS MATERIALIZED ({features_sql})")
        history_queries.append(f"SELECT * FROM month_{month}")
    return f"WITH {', '.join(ctes)} {' UNION ALL '.join(history_queries[1:])}"


BACKFILLED_MONTHS_SQL = _consecutive_months_sql(
    DEFAULT_PERIOD.month_id, DEFAULT_PERIOD.month(2)
)

RESTATED_VALUES_SQL = f"""
WITH runs AS (
    SELECT false AS restated, * FROM ({build_statement("customer_features", loaded_by=DEFAULT_PERIOD.as_of)})
    UNION ALL
    SELECT true, * FROM ({build_statement("customer_features")})
)
SELECT customerid, feature, max(x) FILTER (NOT restated) AS old_value, max(x) FILTER (restated) AS new_value
FROM (SELECT restated, customerid, COLUMNS(* EXCLUDE (restated, month_id, customerid))::DOUBLE FROM runs)
UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (restated, customerid))))
GROUP BY customerid, feature
HAVING abs(new_value - old_value) > 0.000001
"""
