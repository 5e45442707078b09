"""Monthly data quality trends, reconstructed from the change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partledger.operators.groups import get_first_per_group
from partledger.operators.materials.changes import CHANGE_ORDER, is_delete
from partledger.operators.quality.rules import RowRule


def compute_violation_trend(changes: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Count ``opened``, ``resolved`` and ``still_open`` violations per rule and ``month``.

    Each rule has a row for every month from its first violation to the end of the feed. Rules are evaluated on
    month-end snapshots, so a violation opened and fixed in the same month is not counted. Deleting a material resolves
    its violations. Materials are tracked from their first change and those absent from the feed are never counted, so
    ``still_open`` can be lower than the rule's count on the full material master. Both window functions operate at
    monthly grain.
    """
    month = F.trunc(F.to_date("changed_at"), "month")
    latest_first = [F.desc(name) for name in CHANGE_ORDER]
    snapshots = get_first_per_group(
        changes.withColumn("month", month), ["material_id", "month"], latest_first
    )
    violated_ids = F.array_compact(
        F.array(
            *[F.when(~is_delete() & rule.violated(), rule.rule_id) for rule in rules]
        )
    )
    previous_violated_ids = F.lag("now").over(
        Window.partitionBy("material_id").orderBy("month")
    )
    is_violated = F.array_contains("now", F.col("rule_id"))
    monthly_counts = (
        snapshots.select("material_id", "month", violated_ids.alias("now"))
        .withColumn("before", F.coalesce(previous_violated_ids, F.array()))
        .withColumn(
            "rule_id",
            F.explode(
                F.concat(
                    F.array_except("now", "before"), F.array_except("before", "now")
                )
            ),
        )
        .groupBy("month", "rule_id")
        .agg(
            F.count_if(is_violated).alias("opened"),
            F.count_if(~is_violated).alias("resolved"),
        )
    )
    month_spine = (
        changes.agg(
            F.sequence(F.min(month), F.max(month), F.expr("INTERVAL 1 MONTH")).alias(
                "months"
            )
        )
        .select(F.explode("months").alias("month"))
        .withColumn("rule_id", F.explode(F.lit([rule.rule_id for rule in rules])))
    )
    cumulative_window = Window.partitionBy("rule_id").orderBy("month")
    return (
        month_spine.join(monthly_counts, ["month", "rule_id"], "left")
        .fillna(0, ["opened", "resolved"])
        .withColumn(
            "still_open",
            F.sum(F.col("opened") - F.col("resolved")).over(cumulative_window),
        )
        .withColumn("has_begun", F.max("opened").over(cumulative_window) > 0)
        .filter("has_begun")
        .drop("has_begun")
    )
