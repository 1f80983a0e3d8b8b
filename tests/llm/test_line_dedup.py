"""Test the suffix array against Python's sort, and line deduplication against a brute-force reference."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from covermart.llm.line_dedup import filter_repeated_lines, remove_repeated_lines
from covermart.llm.queries import line_dedup
from covermart.llm.suffix_array import suffix_array
from covermart.sources.scratch import ScratchSpace
from tests.llm.support import make_documents_df
from tests.support import row_multiset, make_df, settings

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
}
BOILERPLATE_LINE = "This notice is long enough to count as a repeat all on its own."


def brute_force_line_dedup(rows, min_chars, min_lines):
    """Remove previously seen runs of lines that reach ``min_lines`` or ``min_chars``. Assumes no blank lines."""
    seen_runs, cleaned_rows = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(line.strip() for line in lines[start:end])
                if run in seen_runs and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed_indices.update(range(start, end))
                seen_runs.add(run)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        cleaned_rows.append((doc_id, "\n".join(remaining_lines), len(removed_indices)))
    return Counter(cleaned_rows)


@pytest.mark.parametrize("doublings", [1, 2])
def test_suffix_array_is_sorted_with_correct_lcp(spark, doublings):
    rng = random.Random(doublings)
    shared = rng.choices([-5, 0, 7], k=21)
    sequences = [
        shared,
        [*shared, 0],
        [7, *shared, -5],
        [0] * 9,
        [7],
        [7],
        rng.choices([0, 7], k=16),
    ]
    symbols = [
        (sequence_id, position, symbol, len(sequence) - position)
        for sequence_id, sequence in enumerate(sequences)
        for position, symbol in enumerate(sequence)
    ]
    symbols_df = make_df(
        spark, symbols, sequence="int", position="int", symbol="bigint", remaining="int"
    )
    with settings(spark, MULTI_PARTITION_CONF), ScratchSpace(spark) as scratch:
        suffix_array_df = suffix_array(symbols_df, scratch, doublings)
        rows = sorted(
            suffix_array_df.select("index", "sequence", "position", "lcp").collect()
        )
    suffixes = [sequences[row.sequence][row.position :] for row in rows]
    assert [row["index"] for row in rows] == list(
        range(len(symbols))
    ) and suffixes == sorted(suffixes)
    assert [row.lcp for row in rows] == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_matches_brute_force_on_random_documents(spark):
    rng = random.Random(3)
    shared_lines = ["a", "b", "cc", "ddd", "eeeeeeee", "ffffffffff"]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice([*shared_lines, f"own {doc_id} {i}"])
                for i in range(rng.randint(1, 14))
            ),
        )
        for doc_id in range(60)
    ]
    rows += [(100 + doc_id, text) for doc_id, text in rows[:5]]
    with settings(spark, MULTI_PARTITION_CONF):
        actual = row_multiset(
            remove_repeated_lines(make_documents_df(spark, rows), 10, 4).select(
                "doc_id", "text", "n_removed"
            )
        )
    assert actual == brute_force_line_dedup(rows, min_chars=10, min_lines=4)


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    cases = [
        (1, f"{BOILERPLATE_LINE}\nok\nfirst", f"{BOILERPLATE_LINE}\nok\nfirst", 3, ()),
        (1, f"{BOILERPLATE_LINE}\nok\nfirst", f"{BOILERPLATE_LINE}\nok\nfirst", 3, ()),
        (
            2,
            f"\nown\n\n  {BOILERPLATE_LINE}\r\n\nok\nend\n",
            "\nown\n\nend\n",
            4,
            ((1, 3),),
        ),
        (3, "ok\nshort lines go", "short lines go", 2, ((0, 1),)),
        (None, BOILERPLATE_LINE, "", 1, ((0, 1),)),
        (4, None, None, 0, ()),
        (5, "", "", 0, ()),
        (6, " \n\n", " \n\n", 0, ()),
        (7, long_text, long_text, 30_000, ()),
        (8, f"{long_text}\ntail", "tail", 30_001, ((0, 30_000),)),
    ]
    cleaned_rows = remove_repeated_lines(
        make_documents_df(spark, [case[:2] for case in cases])
    ).collect()
    actual = Counter(
        (row.doc_id, row.text, row.n_lines, tuple(row.removed_runs))
        for row in cleaned_rows
    )
    assert actual == Counter((doc_id, *expected) for doc_id, _, *expected in cases)
    assert {(row.key, row.lines, row["_lines"]) for row in cleaned_rows} == {
        ("junk",) * 3
    }


def test_keeps_only_first_occurrence_of_short_runs(spark):
    rows = [(doc_id, f"own {doc_id}\nShare this page.") for doc_id in range(12)]
    rows += [
        (20, "a\nb\nfirst"),
        (21, "second\na\nb"),
        (22, "x\nthird\nx"),
        (23, "Share this page."),
    ]
    expected = [rows[0], *((doc_id, f"own {doc_id}") for doc_id in range(1, 12))]
    expected += [(20, "a\nb\nfirst"), (21, "second"), (22, "x\nthird")]
    assert row_multiset(
        filter_repeated_lines(make_documents_df(spark, rows)).select("doc_id", "text")
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).isEmpty()


def test_line_dedup_query_matches_brute_force(spark, small):
    documents = (
        spark.read.parquet(f"{small}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = row_multiset(
        line_dedup(spark, small).select("doc_id", "text", "n_removed")
    )
    assert actual == brute_force_line_dedup(documents, min_chars=1, min_lines=1)
