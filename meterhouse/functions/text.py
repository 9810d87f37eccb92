"""Helpers for normalizing text and pseudonymizing identifiers with HMAC tokens."""

import hashlib
import unicodedata

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, pandas_udf, sha2, substring, unhex

from meterhouse.session import create_local_dataframe

_SHA256_BLOCK_BYTES = 64
_TOKEN_HEX_DIGITS = 32


def folded(text: Column) -> Column:
    """Trim surrounding spaces, apply Unicode NFC normalization and lowercase the text.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct values.
    """

    @pandas_udf("string")
    def normalize(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: unicodedata.normalize("NFC", value.strip(" ")).lower(),
            na_action="ignore",
        )

    return normalize(text)


def keyed_token(spark: SparkSession, secret: str, text: Column) -> Column:
    """Return the first 128 bits of the text's HMAC-SHA256 in hex, or null for null input.

    The key is passed to tasks as a scalar subquery, because a literal would leak into query
    plans and event logs.
    """
    key = secret.encode()
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def pad_key(pad: int) -> Column:
        block = bytes(byte ^ pad for byte in key.ljust(_SHA256_BLOCK_BYTES, b"\0"))
        return create_local_dataframe(spark, [(block,)], {"key": "binary"}).scalar()

    # 0x36 and 0x5C are HMAC's inner and outer pads (RFC 2104).
    inner_hash = unhex(sha2(concat(pad_key(0x36), text.cast("binary")), 256))
    return substring(sha2(concat(pad_key(0x5C), inner_hash), 256), 1, _TOKEN_HEX_DIGITS)
