"""Join helpers for small lookup tables, such as the roster, and for tables that grow with the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, left, length, lit

from deskpulse.shared_folder import materialize

MAX_BROADCAST_BYTES = 4 << 20
MAX_BROADCAST_KEYS = 1_000_000

# Number of trailing characters dropped from an id to get the prefix used for pre-filtering.
_NEIGHBOURHOOD_DIGITS = 4


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the size estimated from the files is at most `max_bytes`; otherwise Spark shuffles.

    Conversations are heavily skewed towards a few agents, so roster joins should avoid a shuffle even on clusters
    with automatic broadcast joins disabled.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return broadcast(df) if size_bytes <= max_bytes else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join `df`, whose join keys may be heavily skewed, to `lookup_df`, which has one row per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A plain join to an aggregate on the same keys meets neither
    condition. Null-safe equality partitions differently from the raw keys, so it meets both. Null keys still
    never match.
    """
    aliases = {key: f"_{key}" for key in keys}
    aliased_lookup = lookup_df.dropna(subset=keys).withColumnsRenamed(aliases)
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(aliased_lookup, join_conditions, how).drop(*aliases.values())


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Keep the rows whose key, including null, occurs in the single-column DataFrame `keys_df`.

    This semi-join avoids shuffling a large table. It collects statistics on `keys_df` first, so `keys_df` should be
    cheap to recompute. The key range is pushed down to the scan to prune row groups. Up to `max_broadcast` keys are
    broadcast. Above that, key prefixes are broadcast as a pre-filter if there are few enough, and the remaining rows
    are shuffled. Sequential ids have few distinct prefixes, but the result is correct for any ids.
    """
    (key_name,) = keys_df.columns
    key = col(key_name)
    key_str = col(key_name).cast("string")

    bound_exprs = F.min(key).cast("string"), F.max(key).cast("string")
    key_count, null_count, *bounds = keys_df.agg(
        count("*"), count_if(key.isNull()), *bound_exprs
    ).first()
    if key_count == 0:
        return df.limit(0)
    in_range = key.between(
        *(lit(bound).cast(df.schema[key_name].dataType) for bound in bounds)
    )
    # An IS NULL predicate prevents the scan from skipping any page that contains a null key.
    df = df.filter(key.isNull() | in_range if null_count else in_range)
    if key_count > max_broadcast:
        keys_df = materialize(keys_df.distinct())
        key_count = keys_df.count()
    if key_count <= max_broadcast:
        return _null_safe_semi_join(df, key, broadcast(keys_df))

    key_prefix = left(key_str, length(key_str) - _NEIGHBOURHOOD_DIGITS)
    prefixes_df = keys_df.select(key_prefix).distinct()
    if prefixes_df.count() <= max_broadcast:
        df = _null_safe_semi_join(df, key_prefix, broadcast(prefixes_df))
    return _null_safe_semi_join(df, key, keys_df)


def _null_safe_semi_join(
    df: DataFrame, join_key: Column, keys_df: DataFrame
) -> DataFrame:
    return df.join(
        keys_df.toDF("_allowed"), join_key.eqNullSafe(col("_allowed")), "left_semi"
    )


def with_agent(df: DataFrame, roster: DataFrame, how: str = "inner") -> DataFrame:
    """Add `agent_id` and `agent_name` by joining the roster on `assignee_id`. Unmatched rows are dropped by default."""
    agents = broadcast_if_small(roster.select("agent_id", "agent_name"))
    return df.join(agents, col("assignee_id") == col("agent_id"), how)


def with_authoring_agent(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Keep the rows whose `author_id` matches a roster id cast to string, and add that `agent_id`."""
    members = broadcast_if_small(roster.select("agent_id"))
    return df.join(members, col("author_id") == col("agent_id").cast("string"))


def filter_to_team(
    df: DataFrame, roster: DataFrame, id_column: str = "assignee_id"
) -> DataFrame:
    """Keep the rows whose `id_column` is in the roster."""
    members = broadcast_if_small(roster.select(col("agent_id").alias("_member")))
    return df.join(members, col(id_column) == col("_member"), "left_semi")


def flag_team(
    df: DataFrame,
    roster: DataFrame,
    id_column: str = "assignee_id",
    flag_column: str = "is_support",
) -> DataFrame:
    """Add a non-null Boolean column indicating whether `id_column` is in the roster."""
    members = broadcast_if_small(roster.select(col("agent_id").alias("_member")))
    joined = df.join(members, col(id_column) == col("_member"), "left")
    return joined.withColumn(flag_column, col("_member").isNotNull()).drop("_member")
