"""Table-driven routing and watch list filtering, instead of hardcoded departments and employee."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import rules
from tillflow.functions.money import is_above
from tillflow.functions.text import fold_case
from tillflow.scale.groups import select_unique_records
from tillflow.scale.joins import lookup_join
from tillflow.scale.partitions import with_pushdown_barrier

MAX_EDIT_DISTANCE = 2


def route_by_rules(masked: DataFrame, route_rules: DataFrame) -> DataFrame:
    """Add the lowest matching ``rule_id`` and its ``topic``; drop unmatched purchases.

    A rule has an optional department and an optional price to exceed. Each purchase is joined to
    one row holding its department's rules, then evaluated against those and the global rules,
    which have no department.
    """

    def matches_price(rule: Column) -> Column:
        return rule.price_above.isNull() | is_above(F.col("price"), rule.price_above)

    join_key = fold_case("department").alias("_department")
    rule_list = F.collect_list(F.struct("rule_id", "topic", "price_above"))
    dept_rules = (
        route_rules.dropna(subset="department")
        .groupBy(join_key)
        .agg(rule_list.alias("_own"))
    )
    global_rules = route_rules.where(F.isnull("department")).agg(rule_list).scalar()
    candidates = lookup_join(
        masked.select("*", join_key), dept_rules, ["_department"], ["record_id"], "left"
    ).withColumn("_rules", F.concat(F.coalesce("_own", F.array()), global_rules))
    evaluated = with_pushdown_barrier(
        candidates, "_winner", F.array_min(F.filter("_rules", matches_price))
    )
    return evaluated.where(F.isnotnull("_winner")).select(
        *masked.columns, "_winner.rule_id", "_winner.topic"
    )


def filter_by_watch_list(purchases: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Keep purchases in their employee's watch periods, adding the lowest matching ``watch_id``."""
    date = F.col("purchase_date")

    def contains_date(period: Column) -> Column:
        has_started = period.watch_from.isNull() | (period.watch_from <= date)
        return has_started & (period.watch_until.isNull() | (date < period.watch_until))

    # Collect each employee's periods into one row so the join does not duplicate purchases.
    join_key = fold_case("employee_id").alias("_employee")
    periods = F.sort_array(
        F.collect_list(F.struct("watch_id", "watch_from", "watch_until"))
    )
    employee_periods = watch_list.groupBy(join_key).agg(periods.alias("_periods"))
    joined = lookup_join(
        purchases.select("*", join_key), employee_periods, ["_employee"], ["record_id"]
    )
    return (
        with_pushdown_barrier(
            joined,
            "watch_id",
            F.get(F.filter("_periods", contains_date), 0)["watch_id"],
        )
        .where(F.isnotnull("watch_id"))
        .select(*purchases.columns, "watch_id")
    )


def unrouted_departments(purchases: DataFrame) -> DataFrame:
    """Find department values that match no branch, suggesting a branch within edit distance 2."""
    unrouted = purchases.where(rules.has_card() & rules.branch().isNull())
    department = F.lower("department")
    fuzzy_matches = [
        F.when(F.levenshtein(department, F.lit(name)) <= MAX_EDIT_DISTANCE, name)
        for name in rules.BRANCHES
    ]
    return (
        select_unique_records(unrouted, "department", "store_id")
        .groupBy("department")
        .agg(
            F.count("*").alias("purchase_count"),
            F.count_distinct("store_id").alias("store_count"),
        )
        .withColumn("near_topic", F.coalesce(*fuzzy_matches))
    )
