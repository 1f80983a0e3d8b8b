-- Every stored value as a row, profiled per month and feature.
SELECT month_id, feature, count(x) AS filled, count(*) - count(x) AS missing, count(*) FILTER (x <> 0) AS nonzero,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
FROM (SELECT month_id, COLUMNS(* EXCLUDE (month_id, customerid))::DOUBLE FROM stored_months)
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (month_id))))
GROUP BY ALL
