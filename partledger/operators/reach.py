"""Two-hop reachability counts that avoid the join explosion caused by a few high-degree hubs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.operators.frames import union_all
from partledger.operators.groups import get_top_rows
from partledger.operators.joins import (
    HOT_KEY_PAIR_THRESHOLD,
    find_hot_keys,
    join_salted,
    join_summary,
)
from partledger.scratch import materialize

_MAX_HUBS = 12


def count_reachable_targets(
    first_hop: DataFrame,
    second_hop: DataFrame,
    hot_threshold: int = HOT_KEY_PAIR_THRESHOLD,
) -> DataFrame:
    """Return the exact number of distinct targets ``reached`` from each ``source`` through any ``via``.

    ``first_hop`` must have distinct (``source``, ``via``) rows and ``second_hop`` distinct (``via``, ``target``) rows.
    Both are read several times.

    The join can be heavily skewed: a screw used in every product and sold by every supplier would pair all products
    with all suppliers. A ``via`` with more than ``hot_threshold`` pairs is therefore treated as a hot key. The hottest
    keys are hubs: sources and targets are grouped by a bitmask of their hubs, and the groups are joined instead of
    individual rows. The remaining hot keys are salted and contribute only targets not already reached through a hub.
    """
    hot_keys, hot_key_count = find_hot_keys(first_hop, second_hop, "via", hot_threshold)
    if not hot_key_count:
        return (
            first_hop.join(second_hop, "via")
            .groupBy("source")
            .agg(F.count_distinct("target").alias("reached"))
        )

    top_hot_keys = get_top_rows(hot_keys, [F.desc("pairs"), "via"], _MAX_HUBS)
    hubs = materialize(
        top_hot_keys.selectExpr("via", "shiftleft(1, position - 1) AS bit")
    )
    source_masks = (
        first_hop.join(hubs, "via")
        .groupBy("source")
        .agg(F.bit_or("bit").alias("source_hubs"))
    )
    target_masks = (
        second_hop.join(hubs, "via")
        .groupBy("target")
        .agg(F.bit_or("bit").alias("target_hubs"))
    )
    # Safe to broadcast: there is one count per hub bitmask, so at most 2 ** _MAX_HUBS rows.
    hub_counts = source_masks.join(
        F.broadcast(_count_targets_by_hub_set(source_masks, target_masks)),
        "source_hubs",
    )

    non_hub_pairs = join_salted(
        join_summary(
            first_hop.join(hubs, "via", "left_anti"), source_masks, "source", "left"
        ),
        join_summary(
            second_hop.join(hubs, "via", "left_anti"), target_masks, "target", "left"
        ),
        "via",
        hot_keys,
    )
    non_hub_counts = (
        non_hub_pairs.filter("zeroifnull(source_hubs & target_hubs) = 0")
        .groupBy("source")
        .agg(F.count_distinct("target").alias("reached"))
    )
    return (
        union_all([non_hub_counts, hub_counts])
        .groupBy("source")
        .agg(F.sum("reached").alias("reached"))
    )


def _count_targets_by_hub_set(
    source_masks: DataFrame, target_masks: DataFrame
) -> DataFrame:
    """Count the targets that share at least one hub with each ``source_hubs`` bitmask.

    Two bitmasks are matched only on their lowest common bit to avoid double counting.
    """

    def explode_hub_bits(masks: DataFrame, mask_column: str) -> DataFrame:
        bits = F.explode(F.lit([1 << index for index in range(_MAX_HUBS)]))
        return masks.withColumn("bit", bits).filter(f"bit & {mask_column} != 0")

    return (
        explode_hub_bits(source_masks.select("source_hubs").distinct(), "source_hubs")
        .join(
            explode_hub_bits(
                target_masks.groupBy("target_hubs").count(), "target_hubs"
            ),
            "bit",
        )
        .filter("source_hubs & target_hubs & (bit - 1) = 0")
        .groupBy("source_hubs")
        .agg(F.sum("count").alias("reached"))
    )
