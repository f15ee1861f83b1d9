"""Upsert change events into the orders table and incrementally refresh its aggregates."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from orderlens.functions.columns import alias_columns
from orderlens.operators.joins import filter_by_keys
from orderlens.operators.ranking import top_n_per_group
from orderlens.session import materialize
from orderlens.sources.keyed import KeyedTable

# Null version columns for rows that no event has updated yet.
NULL_EVENT_COLUMNS = (
    "CAST(NULL AS TIMESTAMP_NTZ) AS sent_at",
    "CAST(NULL AS BIGINT) AS event_id",
)


def merge_latest(
    orders: KeyedTable, events_df: DataFrame, carried: Sequence[str] = ()
) -> None:
    """Upsert each order's latest event, by ``sent_at`` and then ``event_id``, unless a newer one is stored.

    The result is unaffected by event batching, ordering or duplicates. ``carried`` lists table columns that events
    lack; their existing values are preserved.
    """
    newest_first = [desc("sent_at"), desc("event_id")]
    latest_df = top_n_per_group(
        events_df.filter("order_id IS NOT NULL"), ["order_id"], newest_first
    )
    if not orders.exists:
        orders.commit(latest_df)
        return
    latest_df = materialize(latest_df)
    existing_df = materialize(
        filter_by_keys(orders.read(around=latest_df), latest_df, ["order_id"])
    )
    existing_aggs = {
        "_stored": "max(struct(sent_at, event_id))",
        **{name: F.max(name) for name in carried},
    }
    joined_df = latest_df.join(
        existing_df.groupBy("order_id").agg(*alias_columns(existing_aggs)),
        "order_id",
        "left",
    )
    updates_df = joined_df.filter(
        "_stored IS NULL OR struct(sent_at, event_id) > _stored"
    ).drop("_stored")
    # Record the full pre-image of replaced rows so that aggregates can tell which groups they left.
    orders.commit(
        updates_df, removed=filter_by_keys(existing_df, updates_df, ["order_id"])
    )


def refresh_totals(
    totals: KeyedTable, orders: KeyedTable, amounts: Mapping[str, Column]
) -> None:
    """Incrementally update per-group sums to the current version of ``orders``, using only the changed rows.

    New rows are added and replaced rows subtracted, so amounts must be integers or decimals to avoid rounding drift.
    If a run fails between the orders commit and the totals commit, the totals catch up on the next call.
    """
    if totals.version < orders.version:
        deltas = {
            name: when(col("_is_removed"), -amount).otherwise(amount)
            for name, amount in amounts.items()
        }
        amounts_df = orders.changed_since(totals.version).select(
            *totals.keys, *alias_columns(deltas)
        )
        if totals.exists:
            changed_keys_df = amounts_df.select(*totals.keys).distinct()
            amounts_df = amounts_df.union(
                filter_by_keys(
                    totals.read(around=changed_keys_df), changed_keys_df, totals.keys
                )
            )
        totals.commit(
            amounts_df.groupBy(*totals.keys).agg(
                *(F.sum(name).alias(name) for name in amounts)
            ),
            orders.version,
        )


def refresh_summary(
    summary: KeyedTable, orders: KeyedTable, summarize: Callable[[DataFrame], DataFrame]
) -> None:
    """Like ``refresh_totals``, but for non-additive aggregates such as distinct counts, min and max.

    Every group that a changed order entered or left is recomputed. Its orders are read from a replica sorted by group
    key, so unaffected groups can be skipped.
    """
    orders_by_group = KeyedTable(
        summary.spark, f"{summary.path}_members", [*summary.keys, *orders.keys]
    )
    _sync_replica(orders_by_group, orders)
    if not summary.exists:
        summary.commit(summarize(orders_by_group.read()), orders.version)
    elif summary.version < orders.version:
        changed_keys_df = materialize(
            orders.changed_since(summary.version).select(*summary.keys).distinct()
        )
        updates_df = filter_by_keys(
            summarize(orders_by_group.read(around=changed_keys_df)),
            changed_keys_df,
            summary.keys,
        )
        summary.commit(updates_df, orders.version, removed=changed_keys_df)


def _sync_replica(replica: KeyedTable, source: KeyedTable) -> None:
    """Sync ``replica``, which holds the same rows under different keys, to the current version of ``source``."""
    if not replica.exists:
        replica.commit(source.read(), source.version)
    elif replica.version < source.version:
        latest_df = top_n_per_group(
            source.changed_since(replica.version),
            replica.keys,
            [desc("_version"), "_is_removed"],
        )
        updates_df = latest_df.filter("NOT _is_removed").drop("_is_removed", "_version")
        replica.commit(
            updates_df,
            source.version,
            removed=latest_df.filter("_is_removed").select(*replica.keys),
        )
