"""Deterministic string tokenization. Tokens support joins and grouping, and are reversible with the secret.

A token is AES-256-GCM ciphertext whose nonce is the HMAC-SHA-256 of the value: a synthetic IV, following
Rogaway and Shrimpton (2006). Two tokens are equal if and only if their values are, and a wrong secret
fails authentication. Tokens leak only the equality and length of their values.
Encryption and decryption use only Spark built-in functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    base64,
    col,
    concat,
    lit,
    replace,
    sha2,
    substring,
    unbase64,
    unhex,
    when,
)

# The salt is fixed so that a secret produces the same tokens on every run. Changing it changes every token.
KEY_SALT = b"covermart tokens v1"
KEY_BYTES = 32
NONCE_BYTES = 12
# Block size of SHA-256 and the two padding bytes of HMAC (RFC 2104).
HMAC_BLOCK = 64
HMAC_INNER_PAD = 0x36
HMAC_OUTER_PAD = 0x5C


class NoOpTokenizer:
    """Drop-in replacement for ``Tokenizer`` when values are stored as plaintext."""

    def constant(self, value: str) -> Column:
        return lit(value)

    def protect(self, df: DataFrame, column: str) -> DataFrame:
        return df

    def unprotect(self, df: DataFrame, column: str) -> DataFrame:
        return df

    def rekey(
        self, df: DataFrame, column: str, transform: Callable[[Column], Column]
    ) -> DataFrame:
        return df.withColumn(column, transform(col(column)))


class Tokenizer:
    """Tokenizes and detokenizes columns using keys derived from a single secret.

    The keys are passed to tasks in a single-row DataFrame because literals would be exposed in
    query plans, logs and error messages.
    """

    def __init__(self, spark: SparkSession, secret: str | bytes) -> None:
        if not secret:
            raise ValueError("the secret must not be empty")
        password = secret.encode() if isinstance(secret, str) else secret
        key_material = hashlib.scrypt(
            password, salt=KEY_SALT, n=2**14, r=8, p=1, dklen=2 * KEY_BYTES
        )
        nonce_key = key_material[KEY_BYTES:].ljust(HMAC_BLOCK, b"\0")
        keys = {
            "cipher": key_material[:KEY_BYTES],
            "inner": bytes(byte ^ HMAC_INNER_PAD for byte in nonce_key),
            "outer": bytes(byte ^ HMAC_OUTER_PAD for byte in nonce_key),
        }
        self._keys = spark.createDataFrame(pa.Table.from_pylist([keys]))

    def constant(self, value: str) -> Column:
        """Tokenize a literal once rather than per row. The plaintext value is visible in query plans."""
        return self._keys.select(
            _encrypt_to_token(lit(value), col).alias("token")
        ).scalar()

    def protect(self, df: DataFrame, column: str) -> DataFrame:
        """Tokenize a string column, preserving nulls."""
        return df.withColumn(column, _encrypt_to_token(col(column), self._key))

    def unprotect(self, df: DataFrame, column: str) -> DataFrame:
        """Detokenize a column. A token created with a different secret fails the job."""
        return df.withColumn(column, self._value(col(column)))

    def rekey(
        self, df: DataFrame, column: str, transform: Callable[[Column], Column]
    ) -> DataFrame:
        """Detokenize a column, apply ``transform`` and retokenize it. Plaintext never leaves the task."""
        plaintext = col("_clear")
        transformed = col("_changed")
        return (
            df.withColumn("_clear", self._value(col(column)))
            .withColumn("_changed", transform(plaintext))
            .withColumn(
                column,
                when(transformed == plaintext, col(column)).otherwise(
                    _encrypt_to_token(transformed, self._key)
                ),
            )
            .drop("_clear", "_changed")
        )

    def _key(self, name: str) -> Column:
        return self._keys.select(name).scalar()

    def _value(self, token: Column) -> Column:
        return aes_decrypt(unbase64(token), self._key("cipher"), lit("GCM")).cast(
            "string"
        )


def _encrypt_to_token(value: Column, get_key: Callable[[str], Column]) -> Column:
    def sha256(key_name: str, message: Column) -> Column:
        return unhex(sha2(concat(get_key(key_name), message), 256))

    plaintext = value.cast("binary")
    nonce = substring(sha256("outer", sha256("inner", plaintext)), 1, NONCE_BYTES)
    ciphertext = aes_encrypt(
        plaintext, get_key("cipher"), lit("GCM"), lit("DEFAULT"), nonce
    )
    # Base64 line wrapping depends on a session setting, so strip line breaks to keep tokens deterministic.
    return replace(base64(ciphertext), lit("\r\n"))
