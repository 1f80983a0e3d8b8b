"""Test language identification on synthetic languages and held-out documents, and Viterbi against brute force."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from covermart.llm.language import (
    viterbi_spans,
    fit_language_model,
    filter_by_language_score,
    label_languages,
)
from covermart.llm.queries import language_id
from tests.llm.support import SYLLABLES, random_text, table, make_documents_df
from tests.support import physical_plan


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (random_text(rng, 60, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    rows += [(None, "aa"), ("", "bb"), ("kaki", None), ("123", "digits only")]
    return fit_language_model(table(spark, rows, "text string, lang string"))


def predict_languages(spark, model, texts):
    rows = label_languages(
        make_documents_df(spark, list(enumerate(texts))), model
    ).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def test_viterbi_finds_optimal_path():
    word_counts = np.array([5, 0, 1, 7, 3, 0])
    switch_penalty = 1.5
    scores = (
        np.random.default_rng(1).normal(size=(3, word_counts.sum())).astype(np.float32)
        * 2
    )
    scores[0, 2] = -np.inf
    span_starts, labels = viterbi_spans(scores, word_counts, switch_penalty)
    word_labels = np.repeat(labels, np.diff([*span_starts, word_counts.sum()]))

    def score_path(path, word_indices):
        return scores[list(path), word_indices].sum() - switch_penalty * sum(
            prev != curr for prev, curr in pairwise(path)
        )

    for word_indices in np.split(
        np.arange(word_counts.sum()), np.cumsum(word_counts[word_counts > 0])[:-1]
    ):
        best_score = max(
            score_path(path, word_indices)
            for path in product(range(3), repeat=len(word_indices))
        )
        assert score_path(word_labels[word_indices], word_indices) == pytest.approx(
            best_score
        )


def test_splits_spans_on_language_change_but_not_on_single_loanword(spark, model):
    rng = random.Random(2)
    aa_text = random_text(rng, 30, "aa")
    bb_text = random_text(rng, 10, "bb")
    bilingual, loanword, mixed_script = predict_languages(
        spark,
        model,
        [
            f"😀 {aa_text}. {bb_text}",
            f"{aa_text} schberg {aa_text}",
            f"{aa_text} пост {aa_text}",
        ],
    )
    aa_end = 2 + len(aa_text)
    assert list(map(tuple, bilingual.spans)) == [
        (2, aa_end, "aa"),
        (aa_end + 2, aa_end + 2 + len(bb_text), "bb"),
    ]
    assert bilingual.lang_pred == "aa" and 0.5 < bilingual.score < 0.8
    assert [span.lang for span in loanword.spans] == ["aa"]
    assert [span.lang for span in mixed_script.spans] == ["aa", "ru", "aa"]


def test_handles_edge_case_texts(spark, model):
    long_text = random_text(random.Random(3), 150_000, "cc")
    texts = [None, "", "12 + 3 ́", "漢字", long_text, "KAKI TUNA", "KAKI TUNA"]
    rows = predict_languages(spark, model, texts)
    assert [(row.lang_pred, row.score, row.spans) for row in rows[:3]] == [
        ("und", 0, [])
    ] * 3
    assert (rows[3].lang_pred, rows[3].score) == ("aa", 0)
    assert list(map(tuple, rows[4].spans)) == [(0, len(long_text), "cc")]
    assert (
        rows[5][1:] == rows[6][1:]
        and rows[5].lang_pred == "aa"
        and rows[5].key == "junk"
    )
    assert model.languages == sorted(SYLLABLES)


def test_filter_keeps_rows_unchanged_and_evaluates_udf_once(spark, model):
    rng = random.Random(4)
    multilingual_text = " ".join(
        random_text(rng, 20, language) for language in SYLLABLES
    )
    docs = make_documents_df(
        spark,
        [(None, random_text(rng, 20)), (2, None), (3, "漢字"), (4, multilingual_text)],
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.collect() == docs.filter("doc_id IS NULL").collect()
    assert physical_plan(filtered_df).count(
        "EvalPython"
    ) == 1 and "Exchange" not in physical_plan(filtered_df)


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = fit_language_model(table(spark, [], "text string, lang string"))
    assert predict_languages(spark, empty_model, ["kaki"])[0].lang_pred == "und"
    assert label_languages(make_documents_df(spark, []), model).isEmpty()


def test_language_id_query_is_accurate_on_held_out_documents(spark, medium):
    labelled_df = language_id(spark, medium).join(
        spark.read.parquet(f"{medium}/documents.parquet"), "doc_id"
    )
    rows = labelled_df.select("held_out", "lang", "lang_pred", "score").collect()
    held_out_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert (
        0.25 < len(held_out_correct) / len(rows) < 0.4
        and np.mean(held_out_correct) > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)
