"""Joins for fact tables with skewed keys, such as a shop kiosk, a guest account or a bestseller."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_list,
    explode,
    expr,
    floor,
    inline,
    isnull,
    last,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    unix_seconds,
    xxhash64,
)

from tillhouse.operators.rows import repeat_rows
from tillhouse.storage.scratch import materialize_with_metrics

_SALT_COLUMN = "_route"
_MAX_INLINE_ROWS = 256

BROADCAST_BYTES = 32 * 1024 * 1024


def lookup_join(
    facts: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to a lookup `table`, spreading hot keys across tasks.

    Spark broadcasts `table` if it is small enough. Otherwise both sides are shuffled, and adaptive query
    execution (AQE) splits skewed partitions. AQE only does so when the join has a dedicated shuffle on
    both sides and no later step relies on its partitioning, which rules out any `table` that was just
    aggregated by the join key. Adding the key's hash to the join keys forces those dedicated shuffles.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*join_keys)
    joined = facts.withColumn(_SALT_COLUMN, key_hash).join(
        table.withColumn(_SALT_COLUMN, key_hash), [*join_keys, _SALT_COLUMN], how
    )
    return joined.drop(_SALT_COLUMN)


def size_aware_lookup_join(
    facts: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `lookup_join`, for when shuffling `facts` costs far more than materializing and measuring `table`.

    Broadcasts `table` if its JSON size is at most `BROADCAST_BYTES`, and falls back to `lookup_join` otherwise.
    """
    materialized, metrics = materialize_with_metrics(
        table, size=F.sum(octet_length(to_json(struct("*"))))
    )
    if (metrics["size"] or 0) > BROADCAST_BYTES:
        return lookup_join(facts, materialized, on, how)
    return facts.join(broadcast(materialized), on, how)


def cross_join(rows: DataFrame, choices: DataFrame) -> DataFrame:
    """Return the Cartesian product of `rows` and `choices`, for results that need every combination.

    `choices` is counted first. If small, it is collected into an array and exploded per row, without a join.
    Otherwise it is hashed into buckets of about `_MAX_INLINE_ROWS` rows, and `rows` is joined to each bucket.
    """
    num_choices = choices.count()
    if num_choices <= _MAX_INLINE_ROWS:
        choices_array = choices.select(collect_list(struct("*"))).scalar()
        return (
            rows.withColumn("_choices", choices_array)
            .select("*", inline("_choices"))
            .drop("_choices")
        )
    num_buckets = lit(num_choices // _MAX_INLINE_ROWS + 1)
    bucketed_choices = choices.withColumn(
        "_bucket", pmod(xxhash64(*choices.columns), num_buckets)
    )
    return lookup_join(
        repeat_rows(rows, num_buckets, "_bucket"), bucketed_choices, "_bucket", "inner"
    ).drop("_bucket")


def asof_join(probes: DataFrame, events: DataFrame, seconds: int) -> DataFrame:
    """Match each probe (key, at) to the key's latest event (key, at, value) at most `seconds` earlier.

    Timestamps are whole seconds, and ties are broken by the smallest value. The result has one row
    (key, at, mark<at, value>) per distinct matched probe, where `mark` is the matching event.

    This avoids a range join. Events are pre-aggregated to the latest one for hours in which the key has no
    probe, and to one per second otherwise. They are then partitioned into time buckets of length `seconds`,
    which bounds the window size even for hot keys. Each probe searches its own bucket and the previous one.
    """
    hour = floor(unix_seconds("at") / 3600)
    time_bucket = floor(unix_seconds("at") / seconds)
    valid_probes = probes.select("key", "at").dropna()
    probed_hours = valid_probes.select(
        "key", hour.alias("hour"), lit(True).alias("probed")
    ).distinct()
    candidate_events = (
        lookup_join(events.withColumn("hour", hour), probed_hours, ["key", "hour"])
        .groupBy(
            "key", "hour", time_bucket.alias("stretch"), expr("if(probed, at, NULL)")
        )
        .agg(expr("min(struct(-unix_seconds(at), at, value)) AS best"))
        .selectExpr("key", "stretch", "best.at", "struct(best.at, best.value) AS mark")
    )
    bucketed_probes = valid_probes.distinct().withColumn(
        "stretch", explode(array(time_bucket - 1, time_bucket))
    )
    lookback_window = (
        Window.partitionBy("key", "stretch")
        .orderBy("at", "is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        candidate_events.unionByName(bucketed_probes, allowMissingColumns=True)
        .withColumn("is_probe", isnull("mark"))
        .withColumn("mark", last("mark", ignorenulls=True).over(lookback_window))
        .filter(f"is_probe AND unix_seconds(at) - unix_seconds(mark.at) <= {seconds}")
        .groupBy("key", "at")
        .agg(F.max("mark").alias("mark"))
    )
