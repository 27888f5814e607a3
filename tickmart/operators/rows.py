"""Row-level DataFrame operators that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]

_BLOOM_FILTER_WORDS = 2**19


def with_column_evaluated_once(
    df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a plain projection into every filter it pushes down. It does not inline
    through a generator, and this one yields exactly one row per input row.
    """
    return df.withColumn(output_col, F.explode(F.array(value)))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has at most half that many partitions.

    Repetitive text compresses so well that a single split may take minutes to parse. Large
    tables already have enough splits and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() * 2 > parallelism
        else df.repartition(parallelism)
    )


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies a limit of up to 1,000 in every map task before the shuffle
    (``WindowGroupLimit``), so a hot key shuffles at most ``limit`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.filter(f"{rank_col} <= {limit:d}")


def first_per_key(df: DataFrame, key: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order``."""
    return top_n_per_key(df, key, order, 1, "_place").drop("_place")


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the last row in ``order``."""
    return first_per_key(df, key, [F.desc(name) for name in order])


def top_n_rows(df: DataFrame, order: SortOrder, limit: int, rank_col: str) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1. Only these enter the unpartitioned window."""
    top_rows = df.orderBy(*order).limit(max(limit, 0))
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def null_safe_join(
    df: DataFrame, other: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``key`` using null-safe equality, keeping the key columns of ``df``.

    Also use this for skewed joins. Adaptive execution splits a skewed partition only if both
    sides come directly from a shuffle, which is not the case for a side just grouped by the join
    key. Null-safe keys are hashed differently, which forces that shuffle on both sides.
    """
    aliases = {name: f"_other_{name}" for name in key}
    conditions = [f"`{name}` <=> `{alias}`" for name, alias in aliases.items()]
    # Compare a hash first: paths and IDs share long prefixes, which makes them slow to sort.
    string_keys = [
        name for name, data_type in df.dtypes if name in key and data_type == "string"
    ]
    if string_keys:
        hash_args = ", ".join(string_keys), ", ".join(
            aliases[name] for name in string_keys
        )
        conditions.insert(0, "xxhash64({}) = xxhash64({})".format(*hash_args))
    joined = df.join(
        other.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def semi_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``, which should have unique keys."""
    return null_safe_join(df, other.selectExpr(*key), key, "left_semi")


def bloom_prefilter(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Prefilter ``df`` for an exact join using a Bloom filter of the keys in ``other``.

    ``df`` is not shuffled. Each key in ``other`` sets one of 33 million bits, which bounds the
    broadcast size. The false positive rate is about 3% per million keys.
    """

    def hash_to_bit(columns: Sequence[Column]) -> tuple[Column, Column]:
        digest = F.xxhash64(*columns)
        bit_offset = digest.bitwiseAND(63).cast("int")
        word_index = F.shiftright(digest, 6).bitwiseAND(_BLOOM_FILTER_WORDS - 1)
        return word_index, F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), bit_offset
        )

    word_index, bit_mask = hash_to_bit(
        [F.col(name).cast(df.schema[name].dataType) for name in key]
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    word_index, bit_mask = hash_to_bit(list(map(F.col, key)))
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(F.broadcast(bloom_filter), is_set, "left_semi")


def without(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Anti join ``df`` with ``other``, which should have unique keys."""
    return null_safe_join(df, other.selectExpr(*key), key, "left_anti")


def with_match_flag(
    df: DataFrame, other: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``other``."""
    other_keys = other.selectExpr(*key).distinct().withColumn(flag_col, F.lit(True))
    return null_safe_join(df, other_keys, key).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )
