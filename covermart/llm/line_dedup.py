"""Deduplicates runs of lines across a corpus, keeping the first occurrence.

Each document is converted to a sequence of line hashes. A unique line cannot be part of a duplicate run,
so documents are split into spans at unique lines, and identical spans are deduplicated. In the suffix
array of the remaining spans, suffixes that start with the same run form a longest common prefix (LCP)
interval. The earliest occurrence in each interval is kept and the others are removed. The texts are
shuffled only once, to join them with the runs to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    least,
    length,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from covermart.llm.frames import join_results, document_key, with_fields
from covermart.llm.ordering import running_total
from covermart.llm.suffix_array import suffix_array
from covermart.operators.joins import spread_join
from covermart.operators.reshape import unused_name
from covermart.sources.scratch import ScratchSpace, store

# A duplicate run is removed if it meets either minimum. The defaults remove runs of any size.
MIN_CHARS = 1
MIN_LINES = 1

_BLANKS = " \t\r\n"
# Matches a newline followed by a non-blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?![ \t\r]*+(?:\n|\z))"


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_lines: int = MIN_LINES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every row of ``docs``, removing runs of lines that occur earlier in the corpus.

    By default, all duplicates are removed regardless of length. Raise both ``min_chars`` and
    ``min_lines`` to keep runs that meet neither. Occurrences are ordered by id, then by position in the
    text. Null ids sort last, and ties on id are broken by a hash of the text. Whole lines are compared
    by a 64-bit hash after trimming whitespace. Blank lines are not counted, and are kept or removed
    with the preceding line.

    Adds ``n_lines`` (before removal), ``n_removed`` and ``removed_runs`` (the ``start`` and exclusive
    ``end`` line of each run), replacing any columns with the same names. Null and blank texts are
    unchanged and have no lines, and a text with all its lines removed is left blank. Rows with the same
    id and text are treated as one document and get the same result. Empty input returns an empty result.
    """
    stats_column = unused_name("report", docs)
    cleaned = _deduplicate_lines(
        docs, stats_column, min_chars, min_lines, id_column, text_column
    )
    return with_fields(cleaned, col(stats_column)).drop(stats_column)


def filter_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_lines: int = MIN_LINES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop rows whose lines are all removed."""
    stats_column = unused_name("report", docs)
    cleaned = _deduplicate_lines(
        docs, stats_column, min_chars, min_lines, id_column, text_column
    )
    stats = col(stats_column)
    return cleaned.filter(
        (stats["n_removed"] == 0) | (stats["n_removed"] < stats["n_lines"])
    ).drop(stats_column)


def _deduplicate_lines(
    docs: DataFrame,
    stats_column: str,
    min_chars: int,
    min_lines: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Remove duplicate runs from ``docs`` and record the removal statistics in ``stats_column``."""
    key = document_key(id_column, text_column)
    lines = split(text_column, _LINE_BREAK)
    with ScratchSpace(docs.sparkSession) as scratch:
        line_hashes = scratch.store(_hash_lines(docs, key, lines), "lines")
        spans = scratch.store(
            _find_repeated_spans(line_hashes, min_chars, min_lines), "stretches"
        )
        distinct_spans = spans.groupBy("symbols").agg(
            F.min(struct("doc", "start", "chars")).alias("first")
        )
        distinct_spans = scratch.store(
            distinct_spans.select("symbols", "first.*"), "originals"
        )
        duplicate_spans = spans.join(distinct_spans, ["doc", "start"], "left_anti")
        suffixes = suffix_array(
            _build_suffix_input(distinct_spans, min_chars, min_lines), scratch
        )
        duplicate_runs = _find_duplicate_runs(suffixes, min_lines, scratch).unionByName(
            duplicate_spans.selectExpr("doc", "start", "start + size(symbols) AS end")
        )
        runs = store(_merge_runs(duplicate_runs), "runs")
    return _remove_runs(
        join_results(docs, key, runs.toDF("key", stats_column)),
        stats_column,
        lines,
        text_column,
    )


def _hash_lines(docs: DataFrame, key: Column, lines: Column) -> DataFrame:
    exploded = docs.select(key.alias("doc"), lines.alias("lines")).select(
        "doc", posexplode("lines")
    )
    trimmed = btrim("col", lit(_BLANKS))
    return exploded.select(
        "doc",
        col("pos").alias("line"),
        xxhash64(trimmed).alias("symbol"),
        length(trimmed).alias("chars"),
    )


def _find_repeated_spans(
    line_hashes: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    """Find contiguous spans of repeated lines that meet ``min_lines`` or ``min_chars``."""
    repeated_hashes = (
        line_hashes.filter("chars > 0").groupBy("symbol").count().filter("count > 1")
    )
    return (
        spread_join(line_hashes, repeated_hashes, "symbol", "left_semi")
        # Lines from duplicate rows are merged before the shuffle, so a task gets one copy of the document.
        .groupBy("doc")
        .agg(sort_array(collect_set(struct("line", "symbol", "chars"))).alias("lines"))
        .select("doc", posexplode("lines"))
        .groupBy("doc", expr("col.line - pos AS gaps_before"))
        .agg(sort_array(collect_list("col")).alias("lines"))
        .selectExpr(
            "doc",
            "lines[0].line AS start",
            "lines.symbol AS symbols",
            "lines.chars AS chars",
        )
        .filter(
            (size("symbols") >= min_lines) | (_array_sum(col("chars")) >= min_chars)
        )
    )


def _build_suffix_input(spans: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """Build the suffix array input. ``needed`` is the minimum removable run length starting at each line."""

    def count_run_chars(start: Column, count: Column) -> Column:
        indices = sequence(start, least(start + count, size("chars")) - 1)
        return _array_sum(transform(indices, lambda i: col("chars")[i]))

    def min_run_length(_: Column, start: Column) -> Column:
        counts = sequence(lit(1), lit(min_lines))
        too_short = F.filter(
            counts, lambda count: count_run_chars(start, count) < min_chars
        )
        return least(size(too_short) + 1, lit(min_lines))

    # Slicing the lengths array, or keeping it in the exploded rows, would copy the whole span for each line.
    lines = arrays_zip("symbols", transform("chars", min_run_length).alias("needed"))
    with_length = spans.select(
        "doc", "start", size("symbols").alias("length"), lines.alias("lines")
    )
    return with_length.select(
        "doc", "start", "length", posexplode_outer("lines")
    ).select(
        struct("doc", "start").alias("sequence"),
        (col("start") + col("pos")).alias("position"),
        col("col.symbols").alias("symbol"),
        (col("length") - col("pos")).alias("remaining"),
        "col.needed",
    )


def _find_duplicate_runs(
    suffixes: DataFrame, min_lines: int, scratch: ScratchSpace
) -> DataFrame:
    """Return all but the earliest occurrence of the longest shared run in each LCP interval.

    Intervals for longer runs nest inside those for shorter ones. Intervals deeper than ``min_lines`` are
    redundant, because each of their lines is also covered by a run of ``min_lines`` that starts later.
    """
    suffix_depths = suffixes.filter("needed <= remaining").selectExpr(
        "struct(sequence.doc, position AS start) AS occurrence",
        "index",
        "part",
        "lcp",
        f"explode(sequence(needed, least(remaining, {min_lines}))) AS depth",
    )
    starts_interval = col("lcp") < col("depth")
    suffix_depths = scratch.store(suffix_depths, "nested")
    members = running_total(
        suffix_depths, "interval", starts_interval.cast("int"), ["index"], by=["depth"]
    )
    intervals = members.groupBy("interval", "depth").agg(
        F.min("occurrence").alias("earliest"),
        F.min(when(~starts_interval, col("lcp"))).alias("length"),
    )
    return (
        spread_join(
            members, intervals.filter("length IS NOT NULL"), ["interval", "depth"]
        )
        .filter("occurrence != earliest")
        .selectExpr(
            "occurrence.doc", "occurrence.start", "occurrence.start + length AS end"
        )
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping runs and collect them into a sorted array per document."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "apart", coalesce(col("start") > max_previous_end, lit(True)).cast("int")
        )
        .withColumn("run", F.sum("apart").over(doc_window))
        .groupBy("doc", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "lines"
            )
        )
        .groupBy("doc")
        .agg(sort_array(collect_list("lines")).alias("runs"))
    )


def _remove_runs(
    docs: DataFrame, stats_column: str, split_text: Column, text_column: str
) -> DataFrame:
    """Remove the runs listed in ``stats_column``, then overwrite that column with removal statistics."""
    # Use a generator (explode) so the text is split once per row rather than once per retained line.
    lines_column = unused_name("lines", docs)
    docs = docs.withColumn(lines_column, explode(array(split_text)))
    lines = col(lines_column)
    runs = coalesce(stats_column, array())
    removed_indices = flatten(
        transform(runs, lambda run: sequence(run["start"], run["end"] - 1))
    )
    retained_indices = array_except(
        sequence(lit(0), array_size(lines) - 1), removed_indices
    )
    leading_blank = (btrim(lines[0], lit(_BLANKS)) == "").cast("int")

    def adjust_bounds(run: Column) -> Column:
        return struct(
            *((run[bound] - leading_blank).alias(bound) for bound in ("start", "end"))
        )

    deduplicated_text = array_join(
        transform(retained_indices, lambda i: lines[i]), "\n"
    )
    stats = struct(
        coalesce(array_size(lines) - leading_blank, lit(0))
        .cast("bigint")
        .alias("n_lines"),
        size(removed_indices).cast("bigint").alias("n_removed"),
        transform(runs, adjust_bounds).alias("removed_runs"),
    )
    return docs.withColumns({text_column: deduplicated_text, stats_column: stats}).drop(
        lines_column
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda total, value: total + value)
