"""Lookup joins that handle large lookup tables and skewed join keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zellige.operators.columns import create_literal_df
from zellige.sources.scratch import materialize

ROW_COUNT = "_row_count"

# A key is hot if its row count exceeds this fraction of an average shuffle partition.
_HOT_KEY_LOAD_THRESHOLD = 0.5
# The top-k sketch finds every key that accounts for more than about 0.1% of the rows. Adaptive
# query execution handles any remaining skew.
_MAX_HOT_KEYS = 1_000
_MAX_TRACKED_KEYS = 20_000
# Use several salt buckets per task to limit the impact of two buckets hashing to the same task.
_SALT_BUCKETS_PER_TASK = 4
# Maximum Bloom filter size in 64-bit words: 8 MB, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class KeyCounts:
    """The ROW_COUNT of the most frequent keys and the total row count, used to detect hot keys without a scan."""

    heaviest: DataFrame
    total: int

    @classmethod
    def of(cls, counted: DataFrame, total: int) -> "KeyCounts":
        """Build from per-key counts. The result outlives `counted`, and the filter is pushed down to its scan."""
        hot_keys_df = counted.filter(
            F.col(ROW_COUNT)
            > int(_HOT_KEY_LOAD_THRESHOLD * total / _get_shuffle_partitions(counted))
        )
        top_keys = hot_keys_df.orderBy(F.desc(ROW_COUNT)).take(_MAX_HOT_KEYS)
        return cls(
            create_literal_df(counted.sparkSession, top_keys, counted.schema), total
        )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size of `df`, estimated from its source files, is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def materialize_with_stats(summary_df: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large input so that `lookup_join` uses its actual size, not the input's."""
    return summary_df if fits_broadcast(summary_df) else materialize(summary_df)


def hot_keys(rows: DataFrame | KeyCounts, keys: Sequence[str]) -> dict[int, int]:
    """Find the keys whose rows would fill more than half of an average shuffle partition.

    Uses precomputed counts if given, otherwise a single scan with bounded memory. Returns a mapping
    from the `xxhash64` of each hot key to the number of salt buckets it needs.
    """
    if isinstance(rows, KeyCounts):
        num_partitions = _get_shuffle_partitions(rows.heaviest)
        total, top_keys = (
            rows.total,
            rows.heaviest.select(F.xxhash64(*keys), ROW_COUNT).collect(),
        )
    else:
        num_partitions = _get_shuffle_partitions(rows)
        sketch = F.call_function(
            "approx_top_k",
            F.xxhash64(*keys),
            F.lit(_MAX_HOT_KEYS),
            F.lit(_MAX_TRACKED_KEYS),
        )
        total, top_keys = rows.agg(F.count("*"), sketch).first()
    loads = {key_hash: count * num_partitions / total for key_hash, count in top_keys}
    return {
        key_hash: math.ceil(load * _SALT_BUCKETS_PER_TASK)
        for key_hash, load in loads.items()
        if load > _HOT_KEY_LOAD_THRESHOLD
    }


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    how: str = "left",
    nulls_match: bool = False,
    keys_from: DataFrame | KeyCounts | None = None,
    spread_by: Sequence[str] = ("*",),
) -> DataFrame:
    """Enrich `rows` with the non-key columns of `lookup_df`, which has one or very few rows per join key.

    The lookup table is broadcast if it is within the broadcast threshold. Otherwise both sides are
    shuffled, and hot keys are salted with a hash of `spread_by`: the whole row by default, or columns
    that identify it. `how` is 'left' or 'inner'. When chaining lookups, pass the original DataFrame
    as `keys_from` so that hot key detection does not recompute earlier joins. If the keys have
    already been counted, pass their `KeyCounts` to skip the scan.
    """
    dtypes = dict(rows.dtypes)
    lookup_keys = [f"_key_{key}" for key in keys]
    aliased_lookup_df = lookup_df.selectExpr(
        *(
            f"CAST(`{key}` AS {dtypes[key]}) AS `{lookup_key}`"
            for key, lookup_key in zip(keys, lookup_keys)
        ),
        *(f"`{column}`" for column in lookup_df.columns if column not in keys),
    )
    equality_op = "<=>" if nulls_match else "="
    join_condition = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{lookup_key}`"
            for key, lookup_key in zip(keys, lookup_keys)
        )
    )

    if fits_broadcast(lookup_df):
        joined_df = rows.join(F.broadcast(aliased_lookup_df), join_condition, how)
    elif salt_buckets := hot_keys(rows if keys_from is None else keys_from, keys):
        num_buckets = F.col("_pieces")
        salted_df = _salt(
            rows, keys, salt_buckets, F.pmod(F.hash(*spread_by), num_buckets), "_salt"
        )
        replicated_df = _salt(
            aliased_lookup_df,
            lookup_keys,
            salt_buckets,
            F.explode(F.sequence(F.lit(0), num_buckets - 1)),
            "_copy",
        )
        joined_df = salted_df.join(
            replicated_df, join_condition & (F.col("_salt") == F.col("_copy")), how
        ).drop("_salt", "_copy")
    else:
        joined_df = rows.join(aliased_lookup_df, join_condition, how)
    return joined_df.drop(*lookup_keys)


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into candidates for a join with `lookup_df` and definite non-matches.

    Only a Bloom filter of the lookup keys is broadcast, so non-matches can skip the join's shuffle.
    Candidates include false positives and still need the exact join; with tens of millions of keys,
    nearly every row is a candidate. Nulls compare as equal. If `lookup_df` is within the broadcast
    threshold, the join needs no shuffle and all rows are candidates. Each output scans `rows` separately.
    """
    if fits_broadcast(lookup_df):
        return rows, rows.filter(F.lit(False))
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*(F.col(key).try_cast(dtypes[key]) for key in keys))
    word_index = key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    # shiftleft uses only the lowest six bits of the shift amount.
    bits = (
        F.call_function(
            "shiftleft", F.expr("1L"), F.shiftright(key_hash, offset).cast("int")
        )
        for offset in (40, 46, 52)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined_df = rows.join(
        F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left"
    )
    # With plain equality, Spark would convert this to an inner join and push a later semi or anti join below it.
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.filter(may_match).drop(*bloom_filter_df.columns), joined_df.filter(
        ~may_match
    ).drop(*bloom_filter_df.columns)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt(
    rows: DataFrame,
    keys: Sequence[str],
    salt_buckets: dict[int, int],
    salt_expr: Column,
    name: str,
) -> DataFrame:
    """Add `salt_expr` as column `name`. It can reference `_pieces`, the salt bucket count for the row's key."""
    values_sql = ", ".join(
        f"({key_hash}L, {count})" for key_hash, count in salt_buckets.items()
    )
    buckets_df = rows.sparkSession.sql(f"VALUES {values_sql} AS hot(_hash, _pieces)")
    return (
        rows.join(F.broadcast(buckets_df), F.xxhash64(*keys) == F.col("_hash"), "left")
        .withColumn("_pieces", F.coalesce("_pieces", F.lit(1)))
        .withColumn(name, salt_expr)
        .drop("_hash", "_pieces")
    )
