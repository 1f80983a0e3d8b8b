"""Tokenization masks contract numbers, preserves equality and is reversible. All secrets and data are synthetic."""

import base64
import hashlib
import hmac
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from covermart.jobs.monthly import run_month
from covermart.period import DEFAULT_PERIOD
from covermart.plain_sql import build_statement
from covermart.plans.facts.cards import get_card_covers
from covermart.protection import numbers, tokens
from covermart.protection.tokens import Tokenizer
from covermart.registry import QUERIES
from covermart.sources.catalog import Sources
from covermart.sources.schemas import FEEDS
from covermart.sources.scratch import store
from tests.support import (
    Tables,
    assert_matches_sql,
    row_multiset,
    connect_duckdb,
    make_df,
    physical_plan,
)

SECRET = "a made-up test secret"
SAMPLE_VALUES = [
    "0123456789",
    "123456789",
    "123456789 ",
    "",
    "čísło",
    "čís",
    "9" * 500,
    "a\0b",
    None,
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark, SECRET)


@pytest.fixture(scope="module")
def values(spark):
    return make_df(
        spark,
        [(value, value) for value in SAMPLE_VALUES * 2],
        clear="string",
        number="string",
    )


def derive_key_material():
    return hashlib.scrypt(
        SECRET.encode(), salt=tokens.KEY_SALT, n=2**14, r=8, p=1, dklen=64
    )


def test_values_round_trip_through_stored_tokens(tokenizer, values):
    stored_df = store(tokenizer.protect(values, "number"), "tokens")
    assert row_multiset(tokenizer.unprotect(stored_df, "number")) == row_multiset(
        values
    )


def test_tokens_are_deterministic_per_value_and_secret(spark, tokenizer, values):
    pairs = row_multiset(tokenizer.protect(values, "number"))
    assert (
        len(pairs) == len({token for _, token in pairs}) == len(SAMPLE_VALUES)
        and (None, None) in pairs
    )
    assert (
        row_multiset(
            Tokenizer(spark, SECRET.encode()).protect(values.repartition(5), "number")
        )
        == pairs
    )
    assert row_multiset(
        Tokenizer(spark, "another").protect(values, "number")
    ).keys() & pairs.keys() == {(None, None)}
    assert not any(
        plaintext in token or "\n" in token for plaintext, token in pairs if plaintext
    )


def test_nonce_is_truncated_hmac_of_plaintext(tokenizer, values):
    for plaintext, token in row_multiset(tokenizer.protect(values.dropna(), "number")):
        assert (
            base64.b64decode(token)[:12]
            == hmac.digest(derive_key_material()[32:], plaintext.encode(), "sha256")[
                :12
            ]
        )


def test_wrong_or_empty_secret_raises(spark, tokenizer, values):
    with pytest.raises(PySparkException, match="AES"):
        Tokenizer(spark, "wrong").unprotect(
            tokenizer.protect(values, "number"), "number"
        ).collect()
    with pytest.raises(ValueError):
        Tokenizer(spark, "")


def test_query_plan_does_not_leak_secret_or_key(tokenizer, values, capsys):
    tokenizer.protect(values, "number").explain(extended=True)
    plans = capsys.readouterr().out.lower()
    assert (
        "aesencrypt" in plans
        and SECRET not in plans
        and derive_key_material()[:8].hex() not in plans
    )


def test_tokenized_table_masks_contract_numbers_and_can_be_normalized(
    spark, tokenizer, tangled, tmp_path
):
    expected = (
        connect_duckdb(tangled).sql(build_statement("normalized_numbers")).fetchall()
    )
    raw_counts = Counter(row[1] for row in expected)
    normalized_counts = Counter(row[2] for row in expected)
    raw_counts[None] = normalized_counts[None] = 0

    sources = Sources.from_folder(spark, tangled)
    counts_df = tokenizer.unprotect(
        numbers.tokenize_contracts(sources, tokenizer, f"{tmp_path}/table"), "token"
    )
    assert set(row_multiset(counts_df)) == {
        (id_, old, raw_counts[old]) for id_, old, _ in expected
    }
    tokenized_df = spark.read.parquet(f"{tmp_path}/table")
    assert {row.cont_acct for row in tokenized_df.collect()} & raw_counts.keys() == {
        None
    }

    token_pairs_df = numbers.normalize_tokenized_contracts(tokenized_df, tokenizer)
    plaintext_df = tokenizer.unprotect(
        tokenizer.unprotect(token_pairs_df, "old_token"), "new_token"
    )
    assert set(row_multiset(plaintext_df)) == {
        (id_, old, new, old != new, normalized_counts[new])
        for id_, old, new in expected
    }


def test_detokenize_feed_restores_original_rows(spark, tokenizer, tangled):
    feed_df = Sources.from_folder(spark, tangled)["policy_register"]
    assert row_multiset(
        numbers.detokenize_feed(tokenizer.protect(feed_df, "cpz"), tokenizer).drop(
            "token"
        )
    ) == row_multiset(feed_df)


def make_protected_sources(spark, tokenizer, folder):
    sources = Sources.from_folder(spark, folder)
    key_columns = {"contract": "cont_acct"} | dict.fromkeys(FEEDS, "cpz")
    tables = {
        name: store(tokenizer.protect(sources[name], column), name)
        for name, column in key_columns.items()
    }
    return sources.replace(**tables)


def test_tokenized_reconciliation_matches_plaintext(spark, tokenizer, tangled):
    protected_sources = make_protected_sources(spark, tokenizer, tangled)
    reconciled_df = numbers.reconcile_tokenized_contracts(
        protected_sources, tokenizer, DEFAULT_PERIOD
    )
    plaintext_df = tokenizer.unprotect(reconciled_df, "token").withColumnRenamed(
        "token", "cont_acct"
    )
    assert (
        assert_matches_sql(
            plaintext_df, build_statement("reconciled_contracts"), tangled
        )
        > 0
    )


def test_card_placeholder_still_collides_with_policy_number_when_tokenized(
    spark, tokenizer, tmp_path
):
    tables = Tables()
    tables.product(411, 3200, 3220)
    tables.add("status_type", cont_stat_type_cd=1, cont_stat_type_ds="In force")
    tables.add("customer_base", customerid=1, month_id=202504)
    tables.policy(1, 411, number="-1")
    tables.add("product", prod_id=31, prod_type_cd=16)
    tables.add("product_name", prod_id=31, prod_nm_cz="Standard")
    tables.add("product_hierarchy", prod_id=31, child_prod_id=31)
    tables.add("card", card_id=1, month_id=202504, account_owner=1)
    tables.add("card_service", card_id=1, prod_id=31)
    sources = make_protected_sources(
        spark, tokenizer, tables.write(tmp_path)
    ).protected_by(tokenizer)
    (features,) = QUERIES["features_portfolio"](spark, sources).collect()
    assert (features.c_active_ins, features.c_total_ins) == (2, 1)


def test_card_placeholder_is_not_encrypted_per_row(spark, tokenizer, tangled):
    sources = Sources.from_folder(spark, tangled)
    covers_df = get_card_covers(sources.protected_by(tokenizer), DEFAULT_PERIOD)
    assert "aesencrypt" not in physical_plan(covers_df).lower()
    assert (
        row_multiset(covers_df)
        == row_multiset(
            tokenizer.protect(get_card_covers(sources, DEFAULT_PERIOD), "cont_acct")
        )
        != {}
    )


@pytest.mark.parametrize(
    "name", ["join_key_investigation", "key_format_profile", "normalization_impact"]
)
def test_tokenized_key_format_audits_match_plaintext(spark, tokenizer, tangled, name):
    sources = make_protected_sources(spark, tokenizer, tangled).protected_by(tokenizer)
    assert (
        assert_matches_sql(
            QUERIES[name](spark, sources), build_statement(name), tangled
        )
        > 0
    )
