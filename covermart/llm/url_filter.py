"""Checks captured URLs against the blocklists and allowlists in effect on the capture date.

The lists arrive as a dated change log, which is converted to validity intervals. Each capture is expanded
into lookup keys that combine its host and parent domains with its path prefixes. An as-of join then keeps
the entries that were active at fetch time. The lists can be any size, and only Spark built-in functions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    floor,
    lag,
    lead,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    split,
    struct,
    substring_index,
    translate,
    unix_date,
    url_decode,
)

from covermart.llm.frames import join_results
from covermart.operators.joins import spread_join
from covermart.sources.scratch import store

# Matches scheme, userinfo, host (group 1), port and path (group 2). Browsers treat a backslash as a slash.
_URL = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//+)?(?:[^/?#]*@)?(\[[0-9a-f:.]+\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"
# Time bucket size for the as-of join. A capture is only joined to intervals that overlap its bucket.
_PERIOD_DAYS = 64


def host_of(url: Column) -> Column:
    """Return the lowercase host of a URL or list entry with surrounding dots trimmed, or null if missing."""
    return nullif(btrim(_extract_url_part(url, 1), lit(".")), lit(""))


def normalize_url(url: Column) -> Column:
    """Normalize a URL or list entry to lowercase ``host/segment/...``, or null if it has no host.

    Drops the scheme, userinfo, port, query, fragment and empty segments. Percent escapes are decoded and
    ``.`` and ``..`` segments are resolved, so an equivalent form of a path cannot bypass a list.
    """
    # Escape plus signs, which url_decode treats as spaces, and bare percent signs, which it rejects.
    escaped = regexp_replace(
        regexp_replace(_extract_url_part(url, 2), "%(?![0-9a-f]{2})", "%25"),
        r"\+",
        "%2b",
    )
    path = concat(lit("/"), lower(url_decode(escaped)))
    subpaths = split(regexp_replace(path, r"/\.?(?=/|\z)", ""), r"/\.\.(?=/|\z)")

    def append_to_parent(acc: Column, subpath: Column) -> Column:
        return concat(regexp_replace(acc, r"/[^/]*+\z", ""), subpath)

    return aggregate(subpaths, host_of(url), append_to_parent)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a list change log to intervals with ``valid_from`` and exclusive ``valid_to`` (null if open).

    Each change has ``list_name``, ``verdict`` (``block`` or ``allow``), ``entry`` (a domain with an
    optional path), ``action`` (``add`` or ``remove``) and an ``effective_on`` date. Adding an existing
    entry or removing a missing one is a no-op. If both actions occur on the same day, ``add`` takes
    precedence. Changes with null or unknown values are ignored. Each window partition has at most one
    row per day, which bounds its size.
    """
    entry_keys = ["entry", "list_name", "verdict"]
    daily_status = (
        changes.filter(
            col("action").isin("add", "remove") & col("verdict").isin("block", "allow")
        )
        .select(
            normalize_url(col("entry")).alias("entry"),
            "list_name",
            "verdict",
            col("effective_on").try_cast("date").alias("valid_from"),
            (col("action") == "add").alias("listed"),
        )
        .dropna()
        .groupBy(*entry_keys, "valid_from")
        .agg(F.max("listed").alias("listed"))
    )
    window = Window.partitionBy(*entry_keys).orderBy("valid_from")
    transitions = daily_status.withColumn(
        "was", lag("listed", default=False).over(window)
    ).filter("listed != was")
    intervals = transitions.withColumn(
        "valid_to", lead("valid_from").over(window)
    ).filter("listed")
    return intervals.select(*entry_keys, "valid_from", "valid_to")


def flag_blocked_captures(
    captures: DataFrame,
    changes: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked`` and the deciding rule's ``list_name``, ``entry`` and ``listed_since`` to each capture.

    An entry matches its domain, all subdomains and all paths under its own. Among the entries active on
    the fetch date (in the session time zone), the longest domain takes precedence, then the longest path.
    Ties prefer block over allow, then the list name that sorts first.

    Captures with no matching entry, or with a null, empty or unparseable URL or timestamp, are not blocked
    and have nulls in the other result columns. URLs can be any length. Duplicate rows are preserved.
    Other columns pass through unless their names collide with a result column. Either input may be empty.
    """
    intervals = store(validity_intervals(changes), "intervals")
    join_key = struct(
        normalize_url(col(url_column)).alias("location"),
        col(time_column).try_cast("date").alias("day"),
    )
    capture_keys = captures.select(join_key.alias("key")).distinct()
    matches = _active_entries(_explode_lookup_keys(capture_keys, intervals), intervals)

    domain = substring_index("entry", "/", 1)
    precedence = struct(
        (-length(domain)).alias("domain_rank"),
        (-length("entry")).alias("path_rank"),
        (col("verdict") == "allow").alias("allowed"),
        "list_name",
        "entry",
        "valid_from",
    )
    verdicts = matches.groupBy("key").agg(F.min(precedence).alias("best"))
    verdicts = verdicts.selectExpr(
        "key",
        "NOT best.allowed AS blocked",
        "best.list_name",
        "best.entry",
        "best.valid_from AS listed_since",
    )
    return join_results(captures, join_key, verdicts).withColumn(
        "blocked", coalesce("blocked", lit(False))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(lower(translate(url, "\\", "/")), _URL, group)


def _explode_lookup_keys(capture_keys: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture key into every ``entry`` that could match it, up to the maximum listed depth."""

    def get_depths(column: str) -> tuple[Column, Column]:
        labels = split(substring_index(column, "/", 1), r"\.")
        return array_size(labels), array_size(split(column, "/"))

    max_depths = intervals.agg(*map(F.max, get_depths("entry"))).first()
    for name, depth, max_depth in zip(
        ("labels", "parts"), get_depths("key.location"), max_depths
    ):
        capture_keys = capture_keys.withColumn(
            name, explode(sequence(lit(1), least(depth, lit(max_depth or 1))))
        )
    host = "substring_index(key.location, '/', 1)"
    path = f"substring(substring_index(key.location, '/', parts), length({host}) + 1)"
    return capture_keys.selectExpr(
        "key", f"concat(substring_index({host}, '.', -labels), {path}) AS entry"
    )


def _active_entries(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join lookups to intervals. Dates after an entry's last change are clamped to that change's period."""

    def to_period(day: Column) -> Column:
        return floor(unix_date(day) / _PERIOD_DAYS)

    last_period = F.max(to_period(coalesce("valid_to", "valid_from"))).alias(
        "last_period"
    )
    entries = intervals.groupBy("entry").agg(last_period)
    periods = sequence(
        to_period(col("valid_from")),
        coalesce(to_period(col("valid_to")), "last_period"),
    )
    by_period = (
        intervals.join(entries, "entry")
        .withColumn("period", explode(periods))
        .drop("last_period")
    )
    day = col("key.day")
    candidates = spread_join(lookups, entries, "entry").withColumn(
        "period", least(to_period(day), "last_period")
    )
    is_active = (col("valid_from") <= day) & (
        col("valid_to").isNull() | (day < col("valid_to"))
    )
    return spread_join(candidates, by_period, ["entry", "period"]).filter(is_active)
