"""Reference SQL for audits that union one query per declared source, or span all stored months."""

from covermart.plain_sql import build_statement
from covermart.sources.schemas import COMPACT_DATE_COLUMNS, SCHEMAS, SourceSchema


def _source_quality_sql(source: SourceSchema) -> str:
    source_sql = f"SELECT {', '.join(f't.{name}' for name in source.columns)} FROM {source.table} t"
    if source.shares_table:
        source_sql += f" WHERE src_name = '{source.name}'"
    bad_interval_condition = (
        "(start_dt < end_dt) IS NOT TRUE" if source.versioned else "false"
    )
    bad_date_conditions = [
        rf"({name} IS NOT NULL AND try_strptime(regexp_extract({name}, '\A[0-9]{{8}}\z'), '%Y%m%d') IS NULL)"
        for name in source.columns
        if name in COMPACT_DATE_COLUMNS
    ]
    return f"""
SELECT '{source.name}' AS src_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({source_sql}))) AS repeated_rows,
       count(*) FILTER ({bad_interval_condition}) AS bad_intervals,
       count(*) FILTER ({" OR ".join(bad_date_conditions) or "false"}) AS bad_dates
FROM ({source_sql})
"""


SOURCE_QUALITY_SQL = "UNION ALL".join(map(_source_quality_sql, SCHEMAS.values()))

STALE_MONTHS_SQL = build_statement("late_feed_rows")
