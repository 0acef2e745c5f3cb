"""Joins and partitioning for skewed data, where a single key accounts for a large share of the rows.

Two session settings select the strategy. They affect only the query plan, never the computation or its input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.gustline.broadcastBytes"
TASK_ROWS_SETTING = "spark.gustline.taskRows"

# Per-row overhead in a broadcast hash table, excluding the values.
_ENTRY_BYTES = 32
# Only this many of the largest keys are salted. Any other key has too small a share of the rows to need it.
_MAX_SALTED_KEYS = 100_000
# High-cardinality keys are counted in this many hash buckets to minimize the shuffle.
_KEY_BUCKETS = 2**14
# Bloom filter sizing: keys per 64-bit word and bits set per key, for a false positive rate below 1%.
_KEYS_PER_WORD = _BITS_PER_KEY = 4

Transform = Callable[[DataFrame], DataFrame]


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(64 * 2**20)))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task. A key that exceeds this is a hot key."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "1000000"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is small enough to broadcast. Supports scalars and numeric arrays."""
    row_bytes = F.lit(_ENTRY_BYTES + 8 * len(df.columns)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif dtype.startswith("array"):
            row_bytes += 8 * F.coalesce(F.array_size(name), F.lit(0)).cast("bigint")
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_threshold(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast threshold; otherwise leave it to be shuffled."""
    return F.broadcast(df) if fits_broadcast(df) else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal, as ``groupBy`` does."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys with more than ``task_rows`` rows (broadcast if small), or None if there are none."""
    is_hot = F.col("count") > task_rows(df.sparkSession)
    hot_keys_df = materialize(df.groupBy(*keys).count().filter(is_hot).select(*keys))
    return None if hot_keys_df.isEmpty() else broadcast_if_small(hot_keys_df)


def transform_by_skew(
    df: DataFrame,
    hot_keys_df: DataFrame | None,
    transform_regular: Transform,
    transform_hot: Transform,
) -> DataFrame:
    """Apply ``transform_hot`` to rows with hot keys and ``transform_regular`` to the rest, then union the results."""
    if hot_keys_df is None:
        return transform_regular(df)
    regular_df, hot_df = (
        null_safe_join(df, hot_keys_df, hot_keys_df.columns, how)
        for how in ("anti", "semi")
    )
    return transform_regular(regular_df).unionByName(transform_hot(hot_df))


def range_partition_by_keys(
    df: DataFrame, keys: Sequence[str], pre_aggregate: Transform
) -> DataFrame:
    """Range-partition ``df`` by ``keys`` in a single shuffle. Intended for tables whose keys are mostly unique.

    Pre-aggregating every key would add a second shuffle for little benefit. Only hot keys, and the few that share
    their hash buckets, go through ``pre_aggregate``, which must return one row per key with the same columns.
    """
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))
    )
    reduced_df = transform_by_skew(
        bucketed_df,
        find_hot_keys(bucketed_df, ["_bucket"]),
        lambda regular_df: regular_df.drop("_bucket"),
        lambda hot_df: pre_aggregate(hot_df.drop("_bucket")),
    )
    return reduced_df.repartitionByRange(*keys)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that definitely do not match ``keys_df`` and rows that might.

    ``keys_df`` should be stored or cached. It may be too large to broadcast, since only its Bloom filter is sent.
    Once the filter reaches the broadcast threshold, additional keys only increase the false positive rate.
    """
    num_words = min(
        keys_df.count() // _KEYS_PER_WORD,
        get_broadcast_threshold(df.sparkSession) // (_ENTRY_BYTES + 16),
    )
    key_hash = F.xxhash64(
        *(F.col(key).cast(df.schema[key].dataType) for key in keys_df.columns)
    )
    word_index = F.pmod(
        F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(max(num_words, 1))
    )
    bitmask = F.lit(0)
    for i in range(_BITS_PER_KEY):
        bit_position = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
        )
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(bloom_df, might_match, "anti"), df.join(
        bloom_df, might_match, "semi"
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a stored or materialized ``lookup_df`` with few rows per key.

    Uses a broadcast join if the lookup table is small enough, and ``salted_join`` otherwise.
    """
    if fits_broadcast(lookup_df):
        return null_safe_join(df, F.broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how, sizes)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting hot keys in ``df`` and replicating their ``lookup_df`` rows for each salt.

    Pass ``sizes`` (the keys and ``count``) if the row counts per key are already known.
    """
    sizes = df.groupBy(*keys).count() if sizes is None else sizes
    # Identify hot keys by hash so that the broadcast is at most a few megabytes, regardless of key size.
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    num_tasks = F.ceil(F.max("count") / task_rows(df.sparkSession))
    salt_counts_df = (
        sizes.groupBy(key_hash.alias("_hash"))
        .agg(num_tasks.alias("_salts"))
        .filter("_salts > 1")
    )
    hot_keys_df = F.broadcast(
        materialize(salt_counts_df.orderBy(F.desc("_salts")).limit(_MAX_SALTED_KEYS))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df, salted_lookup_df = (
        side_df.join(hot_keys_df, key_hash == F.col("_hash"), "left")
        .withColumn("_salt", salt)
        .drop("_hash", "_salts")
        for side_df, salt in (
            (df, F.spark_partition_id() % num_salts),
            (lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        )
    )
    return null_safe_join(salted_df, salted_lookup_df, [*keys, "_salt"], how).drop(
        "_salt"
    )
