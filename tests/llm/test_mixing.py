"""Test source mixing: per-source targets, sampled word counts and proportional interleaving."""

import random
from collections import Counter

import pytest

from covermart.llm.mixing import cycled_weights, plan_mix
from covermart.llm.queries import source_mix
from tests.llm.support import table
from tests.support import row_multiset, make_df, settings

SCHEMA = "doc_id bigint, text string, source string"
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 5,
}


@pytest.fixture(scope="module")
def docs(spark):
    """Documents from sources B, a, é and null (in code point order), with 100, 1,000, 600 and 300 words."""
    doc_counts = {"B": 10, "a": 100, "é": 60, None: 27}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(doc_id, "word\t" * 10, source) for doc_id, source in enumerate(sources)]
    rows += [
        (None, "word " * 10, None),
        rows[-1],
        rows[-1],
        (900, None, "a"),
        (901, " \n", "a"),
    ]
    random.Random(1).shuffle(rows)
    return table(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, cycled_weights(docs, (5, 2, 1)))


def test_redistributes_excess_budget_from_capped_sources(mix):
    rows = mix.shares().collect()
    # B would get 5/13 of 2,000 words but is capped at 300. The remaining 1,700 are split 2 : 1 : 5.
    targets = {"B": 300, "a": 425, "é": 212.5, None: 900}
    # The null source then hits its own cap of 900, leaving 800 to be split 2 : 1.
    targets |= {"a": 800 * 2 / 3, "é": 800 / 3}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source and row.size]
        assert abs(sum(row.taken for row in source_rows) - target) <= 10
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    assert len(rows) == 202 and sum(row.taken for row in rows) == 2_000
    assert {(row.size, row.copies) for row in rows if row.id in (900, 901)} == {(0, 0)}


def test_every_prefix_of_mix_matches_target_proportions(docs, mix):
    mixed_df = mix.documents()
    rows = mixed_df.collect()
    shares = mix.shares().collect()
    assert mixed_df.columns == docs.columns
    planned_copies = Counter(row.id for row in shares for _ in range(row.copies))
    assert Counter(row.doc_id for row in rows) == planned_copies
    targets = {row.source: row.target for row in shares}
    source_counts = Counter()
    for prefix_len, row in enumerate(rows, start=1):
        source_counts[row.source] += 1
        assert all(
            abs(source_counts[source] - prefix_len * target / 2_000) < 2
            for source, target in targets.items()
        )


def test_mix_does_not_depend_on_partitioning(spark, docs, mix):
    with settings(spark, MULTI_PARTITION_CONF):
        repartitioned_shares = row_multiset(
            plan_mix(docs.repartition(3), cycled_weights(docs, (5, 2, 1))).shares()
        )
    assert repartitioned_shares == row_multiset(mix.shares())


def test_reduced_budget_samples_whole_documents_from_weighted_sources_only(spark):
    rows = [(doc_id, "word " * 10, "ab"[doc_id % 2]) for doc_id in range(40)]
    rows.append((99, "word " * 200_000, "long"))
    weights_df = make_df(
        spark, [("a", 1), ("long", 1), ("absent", 9)], source="string", weight="int"
    )
    shares_df = plan_mix(
        table(spark, rows, SCHEMA), weights_df, budget_share=0.001, max_repeats=1
    ).shares()
    assert dict(shares_df.groupBy("source").sum("taken").collect()) == {
        "a": 200,
        "b": 0,
        "long": 0,
    }


def test_duplicate_rows_are_spread_across_sampling_order(spark):
    docs = table(
        spark,
        [(0, "same", "a")] * 300 + [(doc_id, "own", "a") for doc_id in range(1, 601)],
        SCHEMA,
    )
    shares_df = plan_mix(docs, cycled_weights(docs, (1,)), budget_share=0.2).shares()
    sampled_counts = Counter(row.id for row in shares_df.collect() if row.taken)
    assert sampled_counts.total() == 180 and 40 < sampled_counts[0] < 80


def test_empty_input_returns_empty_mix(spark):
    docs = table(spark, [], SCHEMA)
    mix = plan_mix(docs, cycled_weights(docs, (1,)))
    assert mix.shares().isEmpty() and mix.documents().isEmpty()


def test_source_mix_query_meets_each_target_within_one_document(spark, medium):
    shares = source_mix(spark, medium).toPandas()
    source_totals = shares.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max")
    )
    assert source_totals.target.sum() == pytest.approx(shares["size"].sum())
    assert (source_totals.taken - source_totals.target).abs().max() <= shares[
        "size"
    ].max()
    assert (shares.taken <= 3 * shares["size"]).all()
