"""Reference SQL for the named queries, used to validate their results on small datasets in DuckDB.

Each ``.sql`` file sits next to the code it describes and is a naive implementation: it performs every
join and materializes every duplicate row. A file can select from another by name, and can reference
the period's dates through placeholders such as ``$as_of`` and ``$horizon``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date
from functools import cache
from pathlib import Path
from string import Template

from covermart.period import DEFAULT_PERIOD, Period

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_statement(name: str) -> bool:
    """Return whether a ``.sql`` file with the given name exists."""
    return name in _load_sql_files()


def build_statement(
    name: str,
    period: Period = DEFAULT_PERIOD,
    overrides: Mapping[str, str] | None = None,
    loaded_by: date = date.max,
) -> str:
    """Build a self-contained SQL statement for ``name`` over the stored tables.

    ``overrides`` replaces or adds CTEs with rendered SQL. Feed rows loaded after ``loaded_by`` are excluded.
    """
    dates = dict(
        as_of=period.as_of,
        horizon=period.horizon,
        month_ago=period.month_ago,
        loaded_by=loaded_by,
    )
    params = {key: f"DATE '{day}'" for key, day in dates.items()}
    params |= {
        "cap": period.cap,
        "month_id": period.month_id,
        "month_days": period.month_days,
    }
    params |= {f"month_{lag}": period.month(-lag) for lag in range(1, 12)}
    ctes = dict(overrides or {})

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes or not has_statement(cte_name):
            return
        for relation in _RELATION.findall(_load_sql_files()[cte_name]):
            add_cte(relation)
        ctes[cte_name] = Template(_load_sql_files()[cte_name]).substitute(params)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
