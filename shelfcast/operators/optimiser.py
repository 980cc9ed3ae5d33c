"""Compute the optimal integer allocation under stock and shelf constraints, using joins and windows.

Each input row is a demand *line*: ``demand`` units of a product in a store, each with a unit
``value``. Every line also carries its product's ``stock`` and its store's ``shelf`` capacity. Shelf
capacity is shared, so products cannot be optimised independently. Starting from an empty plan, the
solver alternates between two steps, and every intermediate plan is feasible:

* **Relabel** (``appraise``): compute the marginal value of one unallocated unit of each product. The
  unit may go to a store with free capacity, or displace another product's unit, which is then
  reallocated in the same way. Only the first pass scans all lines. A change in a product's marginal
  value only affects the full stores that hold it, so later passes scan just that frontier. Stores
  are cached by hash bucket (``zone``), and buckets outside the frontier are pruned.
* **Push** (``move``): advance unallocated units one store along the best augmenting paths, in all
  stores at once. A push can only lower a product's marginal value, so the labels stay valid and
  displaced units complete their paths without relabelling. The number of passes is therefore
  proportional to the path length. These passes read and rewrite only the stores on a path; the other
  stores are untouched until the next relabel.

The plan is optimal when no unallocated unit can improve the objective. This is the push-relabel flow
algorithm (Goldberg and Tarjan, 1988) with global relabelling, pushing along maximum-gain paths only.
The lines stay distributed throughout, and no product's or store's lines need to fit in a single task.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.functions.numbers import (
    non_negative,
    clamp,
    floor_divide,
    total,
    to_wide_decimal,
)
from shelfcast.operators.groups import Grouping
from shelfcast.operators.sizes import (
    broadcast_if_small,
    get_max_group_rows,
    has_hot_key,
    num_partitions_for,
)
from shelfcast.sources.scratch import IterationState, pin, temporary

log = logging.getLogger(__name__)

# Number of hash buckets (zones) for stores, chosen so that a set of zones fits in a single bigint bitmask.
ZONES = 63


@dataclass(frozen=True)
class Solution:
    """The input lines with allocated ``units``, the objective value, and an upper bound on the optimum."""

    lines: DataFrame
    value: int
    upper_bound: int

    @property
    def status(self) -> str:
        return "optimal" if self.value == self.upper_bound else "feasible"


def optimise(
    lines: DataFrame,
    scenario_keys: Sequence[str] = (),
    tolerance: float = 0.0,
    resume: bool = False,
) -> Solution:
    """Allocate between 0 and ``demand`` ``units`` to each line, maximising the sum of ``units * value``.

    Lines must be unique by store, product and value, and all numeric inputs must be non-negative integers.
    Each combination of ``scenario_keys`` is an independent problem, and all are solved in the same passes.
    The solver stops early once the relative optimality gap is at most ``tolerance``.
    If values depend only on the product, ``resume`` warm-starts from the input ``units``, which must be feasible.
    """
    lines = pin(lines if resume else lines.withColumn("units", F.lit(0).cast("bigint")))
    can_sell = F.least("demand", "value", "stock", "shelf") > 0
    spark = lines.sparkSession
    state = IterationState(lines.filter(can_sell))
    network = _FlowNetwork(state.rows, scenario_keys)
    if not resume:
        with temporary(spark):
            state.replace(
                network.move(
                    network.with_zones(state.rows), network.first_prospects(state.rows)
                )
            )
    while True:
        with temporary(spark):
            with network.by_store(state.rows) as cached_df:
                marginals_df, objective, upper_bound, max_steps = network.appraise(
                    cached_df
                )
                log.info("the plan is worth %d of at most %d", objective, upper_bound)
                if upper_bound - objective <= tolerance * upper_bound:
                    return Solution(
                        state.rows.unionByName(lines.filter(~can_sell)),
                        objective,
                        upper_bound,
                    )
                active_df, inactive_df = network.by_route(cached_df, marginals_df)
                updated_df = network.move_along(active_df, marginals_df, max_steps)
                state.replace(
                    inactive_df.union(updated_df.select(*inactive_df.columns))
                )


def find_binding_constraints(plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flag the stores and products of an optimal plan where raising the limit by one would ship one more unit.

    Every line must have the value 1. A stock constraint is binding if an extra unit could be allocated. A shelf
    constraint is binding if the store is reachable from a currently unallocated unit, possibly by displacing
    units from other stores.
    """
    network = _FlowNetwork(plan, ())
    with network.by_store(plan) as cached_df:
        marginals_df = network.appraise(cached_df, for_all_products=True).prospects
        stores = network.stores_in_reach(cached_df, marginals_df).select(
            "store_id", F.col("in_reach").alias("binding")
        )
    return stores, marginals_df.select(
        "product_id", (F.col("worth") > 0).alias("binding")
    )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class _MarginalValues(NamedTuple):
    """The result of a global relabel.

    ``prospects`` holds each product's unallocated units (``spare``) and marginal value (``worth``). ``steps`` is the
    length of the longest augmenting path that those units take.
    """

    prospects: DataFrame
    value: int
    upper_bound: int
    steps: int


class _FlowNetwork:
    """Push and relabel operations for one set of demand lines.

    The marginal value (``worth``) of an unallocated unit is encoded as ``gain * scale - steps`` for its
    best path. No such path visits a product twice, so with a scale above the product count, paths rank
    by gain and ties go to the shorter path. Leaving the unit in the warehouse has a marginal value of 0.
    """

    def __init__(self, lines: DataFrame, scenario_keys: Sequence[str]):
        product_keys = [*scenario_keys, "product_id"]
        store_keys = [*scenario_keys, "store_id"]
        stats_df = (
            lines.groupBy(*product_keys)
            .count()
            .agg(F.count("*"), non_negative(F.max("count")), total("count"))
        )
        self.product_count, max_product_lines, self.line_count = stats_df.first()
        self.products = Grouping(
            product_keys, hot=max_product_lines > get_max_group_rows(lines)
        )
        self.stores = Grouping(
            ["zone", *store_keys],
            hot=self.line_count > get_max_group_rows(lines)
            and has_hot_key(lines, store_keys),
        )
        self.zone = F.pmod(F.xxhash64(*store_keys), F.lit(ZONES)).cast("int")
        scale = self.product_count + 1

        def decode_gain(marginal_value: Column) -> Column:
            return to_wide_decimal(
                floor_divide(non_negative(marginal_value) + (scale - 1), scale)
            )

        # Marginal values of removing a unit from a line (release), of a store's best way to fit one more unit
        # (opening), and of adding a unit to a line (placement). Built once, because every pass reuses them.
        self.unmet = F.col("demand") - F.col("units")
        self.scaled_value = F.col("value").cast("bigint") * scale
        self.release = F.when(F.col("units") > 0, F.col("worth") - self.scaled_value)
        self.per_store = {"load": F.sum("units"), "best_release": F.max(self.release)}
        self.opening = F.when(F.col("load") < F.col("shelf"), 0).otherwise(
            F.col("best_release")
        )
        self.placement = F.when(self.unmet > 0, self.scaled_value + self.opening - 1)

        def potential_gain(placement: Column) -> Column:
            return to_wide_decimal(self.unmet) * decode_gain(placement)

        is_displaceable = (F.col("units") > 0) & (F.col("load") >= F.col("shelf"))
        self.per_product = [
            non_negative(F.max(self.placement)).alias("worth"),
            F.max("worth").alias("before"),
            F.max(self.unmet).alias("unmet"),
            F.sum(F.col("units") * F.col("value")).alias("earned"),
            F.sum(potential_gain(self.placement)).alias("on_offer"),
            F.bit_or(F.when(is_displaceable, F.expr("shiftleft(1L, zone)"))).alias(
                "held_in"
            ),
        ]

        # For full stores: a line's current placement value, and its change in potential gain since the previous pass.
        previous_release = F.when(
            F.col("units") > 0, F.col("before") - self.scaled_value
        )
        self.openings = {
            "opening": F.max(self.release),
            "earlier_opening": F.max(previous_release),
        }
        current, previous = (
            F.when(self.unmet > 0, self.scaled_value + F.col(name) - 1)
            for name in self.openings
        )
        self.revisions = [
            current.alias("worth"),
            (potential_gain(current) - potential_gain(previous)).alias("on_offer"),
        ]

        can_push = (F.col("spare") > 0) & (F.col("worth") > 0)
        self.progress = [
            F.count_if(can_push & (F.col("worth") == F.col("before"))).alias(
                "on_route"
            ),
            non_negative(
                F.max(F.when(can_push, F.pmod(-F.col("worth"), F.lit(scale))))
            ).alias("steps"),
            F.bit_or(F.when(F.col("worth") != F.col("before"), F.col("held_in"))).alias(
                "frontier"
            ),
            F.count_if(F.least("spare", "unmet") > 0).alias("waiting"),
            total("earned").alias("value"),
            total(
                F.least(
                    "on_offer",
                    to_wide_decimal(F.col("spare")) * decode_gain(F.col("worth")),
                )
            ).alias("headroom"),
        ]

    def with_zones(self, plan: DataFrame) -> DataFrame:
        return plan.withColumn("zone", self.zone)

    def by_store(self, plan: DataFrame) -> AbstractContextManager[DataFrame]:
        """Cache a materialised plan. Unless a store is a hot key, partition it by store so passes avoid a shuffle."""
        plan = self.with_zones(plan)
        store_keys = self.stores.keys
        if not self.stores.hot:
            plan = plan.repartition(num_partitions_for(self.line_count), *store_keys)
        return _cached(plan.sortWithinPartitions(*store_keys))

    def first_prospects(self, plan: DataFrame) -> DataFrame:
        """Return the marginal values for an empty plan, where each product goes directly to its highest-value line."""
        initial_aggs = F.max("stock").alias("spare"), F.max(
            self.scaled_value - 1
        ).alias("worth")
        return pin(
            plan.groupBy(*self.products.keys).agg(*initial_aggs),
            row_count=self.product_count,
        )

    def appraise(
        self, plan: DataFrame, for_all_products: bool = False
    ) -> _MarginalValues:
        """Compute exact marginal values. Each pass extends the paths by one store, until the frontier is empty.

        Any better plan differs from this one by augmenting paths that start at unallocated units, which gives an
        upper bound on the remaining gain.
        """
        stats_df, progress = self._pass(
            plan.withColumn("worth", F.lit(0)), F.max("stock") - F.sum("units")
        )
        if progress.frontier and (progress.waiting or for_all_products):
            store_load_df = self.stores.with_totals(plan, load=F.sum("units"))
            with _cached(
                store_load_df.filter(F.col("load") >= F.col("shelf"))
            ) as full_stores_df:
                while progress.frontier:
                    stats_df, progress = self._revise(
                        stats_df, self._in_zones(full_stores_df, progress.frontier)
                    )
        marginals_df = stats_df.select(*self.products.keys, "spare", "worth")
        return _MarginalValues(
            marginals_df,
            progress.value,
            progress.value + int(progress.headroom),
            progress.steps,
        )

    def by_route(
        self, plan: DataFrame, marginals_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split the plan into lines of stores on a best path, with initial units as ``first_units``, and the rest."""
        lines = self.stores.with_totals(
            self._join(plan, marginals_df), **self.per_store
        )
        flagged_df = self.stores.with_totals(
            lines, is_moving=F.max(self.placement.eqNullSafe(F.col("worth")))
        )
        active_df = flagged_df.filter("is_moving").select(
            *plan.columns, F.col("units").alias("first_units")
        )
        return active_df, flagged_df.filter("NOT is_moving").select(
            *plan.drop("zone").columns
        )

    def move_along(
        self, active_df: DataFrame, marginals_df: DataFrame, max_steps: int
    ) -> DataFrame:
        """Push unallocated units, and any they displace, up to ``max_steps`` times and return the updated lines."""
        state = IterationState(self.move(active_df, marginals_df))
        if max_steps > 1:
            state.replace(state.rows)
        for _ in range(max_steps - 1):
            with temporary(active_df.sparkSession), self.by_store(
                state.rows
            ) as cached_df:
                if (displaced_df := self.follow(cached_df, marginals_df)) is None:
                    break
                state.replace(self.move(cached_df, displaced_df))
        return state.rows

    def follow(
        self, updated_df: DataFrame, marginals_df: DataFrame
    ) -> DataFrame | None:
        """Return the now unallocated units at their previous marginal values, or None if all paths are saturated."""
        unallocated = F.max("spare") - F.sum(F.col("units") - F.col("first_units"))
        stats_df, progress = self._pass(
            self._join(updated_df, marginals_df), unallocated
        )
        displaced_df = stats_df.select(
            *self.products.keys, "spare", F.col("before").alias("worth")
        )
        return displaced_df if progress.on_route else None

    def move(self, plan: DataFrame, marginals_df: DataFrame) -> DataFrame:
        """Push unallocated units one step along their best paths. Displaced units become unallocated."""
        return self._accept(
            self._offer(self._bid(self._join(plan, marginals_df)))
        ).select(*plan.drop("zone").columns)

    def stores_in_reach(self, plan: DataFrame, marginals_df: DataFrame) -> DataFrame:
        """Flag reachable stores: those with unmet demand for a product that is unallocated or in a reachable store."""
        is_reachable = F.max(F.col("available") & (self.unmet > 0))
        is_available = F.col("available") | (F.col("in_reach") & (F.col("units") > 0))
        availability_aggs = F.max("available").alias("before"), F.max(
            is_available
        ).alias("available")
        products = marginals_df.withColumn("available", F.col("spare") > 0)
        while True:
            flagged_df = self.stores.with_totals(
                self._join(plan, products), in_reach=is_reachable
            )
            products = pin(
                flagged_df.groupBy(*self.products.keys).agg(*availability_aggs),
                row_count=self.product_count,
            )
            if products.filter(F.col("available") != F.col("before")).isEmpty():
                return pin(
                    self._join(plan, products)
                    .groupBy(*self.stores.keys)
                    .agg(is_reachable.alias("in_reach"))
                )

    def _pass(
        self, labelled_df: DataFrame, unallocated: Column
    ) -> tuple[DataFrame, Row]:
        """Run one full pass over the lines and return per-product statistics and solver progress."""
        store_load_df = self.stores.with_totals(labelled_df, **self.per_store)
        return self._settle(
            store_load_df.groupBy(*self.products.keys).agg(
                unallocated.alias("spare"), *self.per_product
            )
        )

    def _revise(
        self, stats_df: DataFrame, frontier_df: DataFrame
    ) -> tuple[DataFrame, Row]:
        """Update the statistics incrementally from ``frontier_df``, with the same result as another full pass."""
        keys = self.products.keys
        labelled_df = self._join(frontier_df, stats_df.select(*keys, "worth", "before"))
        updates_df = self.stores.with_totals(labelled_df, **self.openings).select(
            *keys, *self.revisions
        )
        combined_df = stats_df.withColumn("before", F.col("worth")).unionByName(
            updates_df, allowMissingColumns=True
        )
        aggs = (
            (F.sum if name == "on_offer" else F.max)(name).alias(name)
            for name in combined_df.drop(*keys).columns
        )
        return self._settle(combined_df.groupBy(*keys).agg(*aggs))

    def _settle(self, per_product_df: DataFrame) -> tuple[DataFrame, Row]:
        stats_df = pin(per_product_df, row_count=self.product_count)
        return stats_df, stats_df.agg(*self.progress).first()

    def _in_zones(self, lines: DataFrame, zone_mask: int) -> DataFrame:
        """Filter to the zones in ``zone_mask``, using equality predicates so Spark can prune cached batches."""
        return lines.filter(
            " OR ".join(
                f"zone = {zone}" for zone in range(ZONES) if zone_mask >> zone & 1
            )
        )

    def _join(self, plan: DataFrame, per_product_df: DataFrame) -> DataFrame:
        return plan.join(
            broadcast_if_small(per_product_df, self.product_count),
            list(self.products.keys),
        )

    def _bid(self, labelled_df: DataFrame) -> DataFrame:
        """Compute requests on best paths: ``want`` is capped by store ``space``, ``bid`` also by unallocated stock."""
        returnable = F.when(self.release == self.opening, F.col("units")).otherwise(0)
        capacity = F.col("shelf") - F.col("load") + F.col("all_returnable")
        requested = F.when(
            self.placement == F.col("worth"), F.least(self.unmet, capacity)
        ).otherwise(0)
        bid = F.least(requested, "spare")
        lines = self.stores.with_totals(labelled_df, **self.per_store)
        lines = self.stores.with_totals(lines, all_returnable=F.sum(returnable))
        lines = self.stores.with_totals(lines, store_bids=F.sum(bid))
        contention = F.try_divide("store_bids", capacity)
        bid_cols = {
            "returnable": returnable,
            "space": capacity,
            "want": requested,
            "bid": bid,
            "crowding": contention,
        }
        return lines.withColumns(bid_cols).drop(
            *self.per_store, "all_returnable", "store_bids", "worth"
        )

    def _offer(self, bids: DataFrame) -> DataFrame:
        """Distribute each product's unallocated units, prioritising the stores with the fewest alternatives."""
        order = ["crowding", "store_id", F.desc("value")]
        cumulative_df = self.products.with_running(
            bids, order, bids_before=F.col("bid")
        )
        offer = clamp(F.col("spare") - F.col("bids_before"), "bid")
        return self.products.with_totals(
            cumulative_df, wanted=F.sum("want")
        ).withColumns(
            {
                "offer": offer,
                "scarcity": F.col("wanted") / F.greatest("spare", F.lit(1)),
            }
        )

    def _accept(self, offers: DataFrame) -> DataFrame:
        """Apply offers to each store, accepting the least scarce products first and displacing the scarcest."""
        order = ["scarcity", "product_id", F.desc("value")]
        cumulative_df = self.stores.with_running(
            offers, order, offers_before=F.col("offer"), kept_first=F.col("returnable")
        )
        accepted = clamp(F.col("space") - F.col("offers_before"), "offer")
        remaining_capacity = non_negative(F.col("space") - F.col("all_offers"))
        displaced = F.col("returnable") - clamp(
            remaining_capacity - F.col("kept_first"), "returnable"
        )
        updated_units = F.col("units") + accepted - displaced
        return self.stores.with_totals(
            cumulative_df, all_offers=F.sum("offer")
        ).withColumn("units", updated_units)
