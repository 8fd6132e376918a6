"""Null-safe and skew-tolerant joins.

Throughout the library, broadcast hints are applied only to tables that have been counted or are bounded
by construction. All others are left to Spark's auto-broadcast threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
ROWS_PER_SALT = 10_000
SALTS_PER_PARTITION = 4
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 50_000
BLOOM_FILTER_CELLS = 1 << 21


def is_short(rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Check whether ``rows`` is small enough to broadcast. Stops scanning partitions once ``max_rows`` is exceeded."""
    return not rows.select().offset(max_rows).take(1)


def broadcast_if_short(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a lookup table, such as the parties, if it is small. Derived DataFrames inherit it.

    The few keys of such a table are all hot, and Spark cannot estimate the size of a database table in
    advance. A large table is shuffled instead, with adaptive query execution handling the skew.
    """
    return F.broadcast(rows) if is_short(rows, max_rows) else rows


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def salt_hot_keys(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str | Column],
    group_size: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column to both sides to split the hot keys of ``rows``.

    Rows with a hot key are salted by a hash of ``salt_by``, and the matching rows of ``right`` are
    replicated for each salt; all other keys get salt 0. A hot key gets enough salts to cover the shuffle
    partitions evenly or, if ``group_size`` is set, to leave about that many rows per salt.

    Only the ``MAX_HOT_KEYS`` most frequent keys are salted, which bounds the broadcast size. The remaining
    keys are joined unsalted, as each accounts for too small a share of the rows to cause skew.
    """
    target_salts = F.ceil(F.count("*") / (group_size or ROWS_PER_SALT))
    if group_size is None:
        target_salts = F.least(
            target_salts, F.lit(SALTS_PER_PARTITION * _get_shuffle_partitions(rows))
        )
    hot_keys = F.broadcast(
        rows.groupBy(*keys)
        .agg(target_salts.alias("_n_salts"))
        .filter(F.col("_n_salts") > 1)
        .orderBy(F.desc("_n_salts"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))
    salted = join_null_safe(rows, hot_keys, keys, "left").withColumn(
        SALT, F.pmod(F.xxhash64(*salt_by), n_salts)
    )
    replicated = join_null_safe(right, hot_keys, keys, "left").withColumn(
        SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.drop("_n_salts"), replicated.drop("_n_salts")


def join_skewed(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    may_broadcast: bool = True,
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti join, salting the keys that are skewed in ``rows``.

    If ``may_broadcast`` is false, both sides are shuffled regardless of Spark's size estimates.
    """
    salted, replicated = salt_hot_keys(rows, right, keys, _salt_hash_columns(salt_by))
    return join_null_safe(
        salted,
        replicated if may_broadcast else replicated.hint("merge"),
        [*keys, SALT],
        how,
    ).drop(SALT)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join like ``join_skewed``, but broadcast ``lookup`` if it is small, to avoid shuffling ``rows``.

    ``lookup`` is counted first, so it should be materialized or cheap to read.
    """
    if is_short(lookup, max_rows):
        return join_null_safe(rows, F.broadcast(lookup), keys, how)
    return join_skewed(rows, lookup, keys, salt_by, how)


def join_low_cardinality(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Inner join with a small lookup table on low-cardinality keys, such as the year.

    ``lookup`` is replicated once per shuffle partition, so the work is distributed even without a broadcast.
    """
    n_salts = _get_shuffle_partitions(rows)
    salted = rows.withColumn(
        SALT, F.pmod(F.hash(*_salt_hash_columns(salt_by)), F.lit(n_salts))
    )
    replicated = lookup.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted.join(replicated, [*keys, SALT]).drop(SALT)


def bloom_prefilter(rows: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Keep the ``rows`` whose key may be in ``right``, without shuffling them. An exact join must follow.

    The keys of ``right`` are aggregated into a Bloom filter of at most ``BLOOM_FILTER_CELLS`` words, which bounds
    the broadcast size for any number of keys. The false positive rate climbs beyond a few tens of millions of keys.
    """
    hash_sql = f"xxhash64(`{key}`)"
    word_index = F.expr(f"{hash_sql} & {BLOOM_FILTER_CELLS - 1}")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom = F.broadcast(
        right.groupBy(word_index.alias("_cell")).agg(F.bit_or(mask).alias("_bits"))
    )
    return rows.join(
        bloom,
        (word_index == F.col("_cell")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        "left_semi",
    )


def deduplicate_with_counts(rows: DataFrame, count_col: str) -> DataFrame:
    """Deduplicate rows, storing each row's number of occurrences in ``count_col``.

    Sums over a later join can be weighted by this count, so the duplicates never have
    to be joined.
    """
    return rows.groupBy(rows.columns).agg(F.count("*").alias(count_col))


def _salt_hash_columns(columns: Sequence[str]) -> list[str | Column]:
    """Return the salt hash inputs: ``columns`` plus the partition ID, so exact duplicates are also distributed.

    Unlike a random number or a row counter, the partition ID is stable across task retries.
    """
    return [*columns, F.spark_partition_id()]


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
