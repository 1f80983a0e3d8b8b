"""Test each stage of the corpus pipeline on a synthetic corpus with one case per rule."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from covermart.sources.scratch import store
from tests.llm.support import random_text, table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run_all_stages(spark, rows):
    docs, results = table(spark, rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == table(spark, [], SCHEMA).dtypes
        docs = store(stage(spark, docs, "unused"), name)
        results[name] = docs.collect()
    return results


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    clean_texts = {doc_id: random_text(rng, 200) for doc_id in range(30)} | {
        30: random_text(rng, 20_000)
    }
    edge_cases = {
        40: None,
        41: "",
        42: "404",
        43: clean_texts[0],
        44: f"{clean_texts[1]}\nkaki tuna",
        45: f"{clean_texts[30]} kaki",
    }
    return clean_texts | edge_cases | {None: random_text(rng, 200)}


@pytest.fixture(scope="module")
def results(spark, corpus):
    sources = ["large"] * 4 + ["small", None]
    rows = [
        (
            doc_id,
            text,
            "aa" if i % 5 else None,
            sources[i % 6],
            len(text) if text else None,
        )
        for i, (doc_id, text) in enumerate(corpus.items())
    ]
    return run_all_stages(spark, [*rows, rows[2]])


def doc_ids_after_stage(results, stage):
    return Counter(row.doc_id for row in results[stage])


def test_each_filter_drops_only_expected_documents(results):
    clean_ids = [*range(31), None]
    assert doc_ids_after_stage(results, "language_id") == Counter(
        [*clean_ids, 2, 43, 44, 45]
    )
    assert doc_ids_after_stage(results, "line_dedup") == Counter(
        [*clean_ids, 2, 44, 45]
    )
    assert doc_ids_after_stage(results, "simhash_dedup") == Counter([*clean_ids, 44])


def test_line_dedup_modifies_only_documents_with_repeated_lines(results, corpus):
    changed_rows = [
        row for row in results["line_dedup"] if row.text != corpus[row.doc_id]
    ]
    assert [(row.doc_id, row.text, row.n_chars) for row in changed_rows] == [
        (44, "kaki tuna", 9)
    ]
    assert changed_rows[0].n_removed == "junk"


def test_mix_upsamples_documents_and_all_are_tokenized(results):
    assert max(doc_ids_after_stage(results, "source_mix").values()) == 3
    assert doc_ids_after_stage(results, "sentencepiece") == doc_ids_after_stage(
        results, "source_mix"
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) > 0
        for row in results["sentencepiece"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
