"""Test SimHash deduplication against reference fingerprints and brute-force pairwise comparison."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from covermart.llm.queries import simhash_dedup
from covermart.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    near_duplicate_groups,
)
from covermart.sources.scratch import ScratchSpace
from tests.llm.support import (
    random_text,
    reference_connected_components,
    make_documents_df,
)
from tests.support import row_multiset, make_df, physical_plan, settings

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def brute_force_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_connected_components(
        distinct_fingerprints, brute_force_near_pairs(distinct_fingerprints, 2)
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def assert_links_are_exact(spark, fingerprints, max_distance):
    fingerprints_df = make_df(
        spark,
        [(signed(fingerprint),) for fingerprint in fingerprints],
        fingerprint="bigint",
    )
    with ScratchSpace(spark) as scratch:
        actual = (
            find_hamming_pairs(fingerprints_df, max_distance, scratch)
            .toArrow()
            .to_pydict()
        )
    expected = {
        frozenset(map(signed, pair))
        for pair in brute_force_near_pairs(fingerprints, max_distance)
    }
    assert set(map(frozenset, zip(actual["a"], actual["b"]))) == expected


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    base_text = random_text(rng, 1_500)
    near_duplicates = [
        (doc_id, f"{base_text} {random_text(rng, doc_id)}") for doc_id in range(1, 30)
    ]
    edge_case_texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É é x",
        "two\x0bwords",
        "a b c " * 20_000,
        random_text(rng, 40),
    ]
    duplicate_id_rows = [
        near_duplicates[0],
        (100, "the same id, another text"),
        (None, "one"),
        (None, "without any id"),
    ]
    return [
        *near_duplicates,
        *enumerate(edge_case_texts, start=100),
        *duplicate_id_rows,
    ]


def test_groups_match_brute_force(spark, rows):
    expected = [
        (doc_id, signed(fingerprint), component)
        for doc_id, fingerprint, component in reference_duplicate_groups(rows)
    ]
    assert (
        len({fingerprint for _, fingerprint, component in expected if component == 1})
        > 1
    )
    assert row_multiset(
        near_duplicate_groups(make_documents_df(spark, rows))
    ) == Counter(expected)


def test_keeps_one_unchanged_row_per_group(spark, rows):
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    expected = {
        row
        for row, (doc_id, _, component) in zip(rows, reference_duplicate_groups(rows))
        if doc_id == component
    }
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == Counter(expected)


def test_texts_are_shuffled_once(spark, small):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = physical_plan(
            drop_near_duplicates(spark.read.parquet(f"{small}/documents.parquet"))
        )
    assert plan.count("Exchange") == plan.count("FileScan") == 2


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_finds_all_pairs_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(600)
    ]
    assert_links_are_exact(
        spark, {rng.choice(centres) ^ mask for mask in flip_masks}, distance
    )


def test_finds_all_pairs_in_skewed_buckets(spark):
    rng = random.Random(5)
    skewed_fingerprints = {
        rng.getrandbits(13) << 51 | rng.getrandbits(1) for _ in range(1_500)
    }
    assert_links_are_exact(
        spark, skewed_fingerprints | {rng.getrandbits(14) for _ in range(800)}, 2
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_simhash_dedup_query_returns_hex_fingerprints(spark, small):
    documents = (
        spark.read.parquet(f"{small}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in reference_duplicate_groups(documents)
    ]
    assert row_multiset(simhash_dedup(spark, small)) == Counter(expected)
