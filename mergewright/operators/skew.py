"""Mitigate data skew when a few hot keys account for a large fraction of the rows."""

from collections.abc import Mapping, Sequence
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from mergewright.sizing import fits_broadcast, get_shuffle_parallelism

# A key is hot if it has at least 1/n of the rows, where n is twice the shuffle parallelism, clamped to these
# bounds. There can be at most n hot keys.
FEWEST_SHARES, MOST_SHARES = 200, 100_000

_SALT = "_salt"


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys, using a single-pass frequent-items sketch that shuffles no input rows."""
    max_hot_keys = min(
        max(2 * get_shuffle_parallelism(df.sparkSession), FEWEST_SHARES), MOST_SHARES
    )
    frequent_items, row_count = (
        df.select(xxhash64(*keys).alias("key"))
        .agg(
            expr(f"approx_top_k(key, {max_hot_keys}, {max_hot_keys * 10})"),
            F.count("*"),
        )
        .first()
    )
    return [
        key_hash
        for key_hash, count in frequent_items
        if count > 1 and count * max_hot_keys >= row_count
    ]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot_hashes: Sequence[int] | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run an inner, left, left semi or left anti join, salting the hot keys of `left` across tasks.

    Left rows with a hot key are salted by the hash of `spread_by`, which should vary within the key, and
    only the right rows with hot keys are replicated. Salting is skipped if the right side is small enough
    to broadcast. The join keys must have the same types on both sides. When joining the same `left`
    repeatedly, pass the result of `find_hot_key_hashes` as `hot_hashes`.

    Spark estimates table size from file size. Disable `may_broadcast` if the right side grows with the
    input and compresses so well that a broadcast would send millions of rows through the driver.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied right rows")
    is_broadcast = may_broadcast and fits_broadcast(right)
    right = right if may_broadcast else right.hint("merge")
    if is_broadcast or not (
        hot_hashes := (
            find_hot_key_hashes(left, on) if hot_hashes is None else hot_hashes
        )
    ):
        return left.join(right, list(on), how)
    if left.select(*on).dtypes != right.select(*on).dtypes:
        raise TypeError(f"the types of {', '.join(on)} differ between the two sides")
    num_salts = 4 * get_shuffle_parallelism(left.sparkSession)
    quoted_keys = ", ".join(f"`{key}`" for key in on)
    is_hot = expr(
        f"xxhash64({quoted_keys}) IN ({', '.join(f'{key_hash}L' for key_hash in hot_hashes)})"
    )
    left_salt = when(is_hot, pmod(F.hash(*spread_by), num_salts)).otherwise(0)
    right_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted_left = left.withColumn(_SALT, left_salt)
    salted_right = right.withColumn(_SALT, right_salts)
    return salted_left.join(salted_right, [*on, _SALT], how).drop(_SALT)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Add group-level `aggregates` to each row, or nulls if any of its keys is null.

    Unlike a window function, this does not need a whole group in a single task.
    """
    return salted_join(
        df, df.groupBy(*keys).agg(*aggregates), keys, "left", spread_by=spread_by
    )


def repartition_by_size(
    df: DataFrame,
    partition_key: Column,
    sizes: Mapping[object, int],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Repartition by `partition_key`, spreading each key over tasks in proportion to its share of `sizes`.

    Before a write partitioned by that key, this gives rare keys a single file and splits hot keys into several.
    """
    rows_per_task = sum(sizes.values()) / get_shuffle_parallelism(df.sparkSession)
    hot_key_salt_counts = {
        key: ceil(size / rows_per_task)
        for key, size in sizes.items()
        if size > rows_per_task
    }
    num_salts = lit(1)
    if hot_key_salt_counts:
        num_salts = coalesce(
            create_map(*map(lit, chain(*hot_key_salt_counts.items())))[partition_key],
            num_salts,
        )
    return df.repartition(partition_key, pmod(F.hash(*spread_by), num_salts))
