"""Joins that handle data skew, where a hot key such as the guest account holds a large share of the rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from orderlens.functions.columns import column, quoted
from orderlens.session import materialize

ROWS_PER_SALT = 100_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_BYTES = 32 * 2**20
# Each Bloom filter word is broadcast with its index, 16 bytes in total.
BLOOM_FILTER_WORDS = MAX_BROADCAST_BYTES // 16

_BLOOM_BITS_PER_KEY = 4


def salt_hot_keys(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_source: Column,
    rows_per_salt: int = ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, so that joining on ``(key, _salt)`` matches the same rows as ``key`` without skew.

    A hot key's rows are distributed across several salts, and its lookup rows are replicated for each. Only the top
    ``MAX_HOT_KEYS`` keys by row count are broadcast; any other key holds less than 0.01% of the rows. ``salt_source``
    must be an int expression that varies among a key's rows and is stable across task retries.
    """
    counts = df.filter(column(key).isNotNull()).groupBy(key).count()
    hot_keys = (
        counts.filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
    )
    salt_counts = broadcast(
        hot_keys.select(
            key, ceil(col("count") / rows_per_salt).cast("int").alias("_salts")
        )
    )

    n_salts = coalesce("_salts", lit(1))
    # Null keys never match, so they can go to any partition.
    salt = when(column(key).isNull(), salt_source).otherwise(pmod(salt_source, n_salts))
    exploded_salts = explode(sequence(lit(0), n_salts - 1))
    return (
        df.join(salt_counts, key, "left").withColumn("_salt", salt).drop("_salts"),
        lookup.join(salt_counts, key, "left")
        .withColumn("_salt", exploded_salts)
        .drop("_salts"),
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Left join ``df`` to ``lookup``, salting hot keys. ``lookup`` must have one row per key.

    The salt is derived from the input partition ID, so even identical rows can be spread across salts.
    """
    salted_df, salted_lookup = salt_hot_keys(
        df, lookup, key, spark_partition_id(), rows_per_salt
    )
    return salted_df.join(salted_lookup, [key, "_salt"], "left").selectExpr(
        *_joined_columns(df, lookup)
    )


def join_small_lookup(
    df: DataFrame, lookup: DataFrame, key: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Left join a typically small lookup: broadcast it if it fits in ``max_bytes``, otherwise use ``join_lookup``.

    Adaptive query execution would also detect a small lookup, but only after starting to shuffle all of ``df``.
    """
    lookup = materialize(lookup)
    if _size_in_bytes(lookup) > max_bytes:
        return join_lookup(df, lookup, key)
    return df.join(broadcast(lookup), key, "left").selectExpr(
        *_joined_columns(df, lookup)
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) rows whose key occurs in ``keys_df``, using null-safe equality."""
    renamed_keys = keys_df.select(*keys).toDF(*(f"_wanted_{key}" for key in keys))
    return df.join(
        renamed_keys,
        [column(key).eqNullSafe(column(f"_wanted_{key}")) for key in keys],
        how,
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Drop unmatched rows during the scan if ``keys_df`` is small enough to broadcast; otherwise keep all rows.

    This is only an optimization. The caller must still join, and gets the same result either way.
    """
    if _size_in_bytes(keys_df) > max_bytes:
        return df
    return filter_by_keys(df, broadcast(keys_df), keys_df.columns)


def bloom_filter_by_key(
    df: DataFrame, keys_df: DataFrame, key: str, n_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Keep every row whose ``key`` occurs in ``keys_df``, and drop most others during the scan.

    Broadcasts a Bloom filter of at most ``n_words`` 64-bit words, regardless of the number of keys. The false positive
    rate is about 1% at five keys per word and 6% at ten, so the caller must still join.
    """
    hashed = xxhash64(column(key).cast(df.schema[key].dataType))
    # The low bits of the hash select the word, and the high bits select the bit offsets within it.
    offsets = (
        shiftright(hashed, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), bit) for bit in offsets),
    )
    word_index = pmod(hashed, lit(n_words))
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == bloom_filter["_word"]) & (
        bloom_filter["_bits"].bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _joined_columns(df: DataFrame, lookup: DataFrame) -> list[str]:
    return [quoted(name) for name in dict.fromkeys([*df.columns, *lookup.columns])]


def _size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size from the serialized JSON size, which unlike a row count accounts for long values."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
