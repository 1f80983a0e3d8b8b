"""Jobs that store and join tokenized contract numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, zeroifnull

from covermart.functions.identifiers import normalize_number
from covermart.operators.copies import explode_copies
from covermart.operators.joins import spread_join
from covermart.period import Period
from covermart.plans.contracts.reconciliation import reconcile_contracts
from covermart.protection.tokens import Tokenizer
from covermart.sources.catalog import Sources
from covermart.sources.scratch import store


def _with_token_count(df: DataFrame, token_column: str) -> DataFrame:
    """Add ``same_token``, the number of rows sharing each row's token, or 0 if the token is null."""
    token_counts = df.groupBy(token_column).agg(count("*").alias("same_token"))
    joined = spread_join(df, token_counts, token_column, "left")
    return joined.select(*df.columns, zeroifnull("same_token").alias("same_token"))


def tokenize_contracts(
    sources: Sources, tokenizer: Tokenizer, target: str | None = None
) -> DataFrame:
    """Write contracts with tokenized numbers to ``target``; return each contract's token and its row count."""
    tokenized_contracts = store(
        tokenizer.protect(sources["contract"], "cont_acct"),
        "protected_contract",
        target,
    )
    return _with_token_count(
        tokenized_contracts.selectExpr("cont_id", "cont_acct AS token"), "token"
    )


def detokenize_feed(tokenized_feed: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Detokenize a feed's ``cpz`` column, keeping the original token in ``token``."""
    return tokenizer.unprotect(
        tokenized_feed.selectExpr("cpz AS token", "cpz", "* EXCEPT (cpz)"), "cpz"
    )


def normalize_tokenized_contracts(
    tokenized_contracts: DataFrame, tokenizer: Tokenizer, target: str | None = None
) -> DataFrame:
    """Map each contract's stored token to the token of its normalized number.

    The mapping is written to ``target`` so that other tables can be migrated to the new tokens.
    """
    tokens = tokenized_contracts.selectExpr(
        "cont_id", "cont_acct AS old_token", "cont_acct AS new_token"
    )
    token_map = store(
        tokenizer.rekey(tokens, "new_token", normalize_number), "token_map", target
    )
    return _with_token_count(
        token_map.selectExpr("*", "IF(old_token != new_token, 1, 0) AS changed"),
        "new_token",
    )


def reconcile_tokenized_contracts(
    sources: Sources, tokenizer: Tokenizer, period: Period
) -> DataFrame:
    """Reconcile contracts from tokenized sources, returning the tokenized contract number as ``token``."""
    reconciled = reconcile_contracts(sources.protected_by(tokenizer), period)
    return explode_copies(reconciled).withColumnRenamed("cont_acct", "token")
