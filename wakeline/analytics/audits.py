"""Data quality audits of the input and row counts for each pipeline step."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline_outer,
    lit,
    struct,
    when,
)

from wakeline.config import DEFAULT_RULES, DEFAULT_THRESHOLDS, KeepRules, Thresholds
from wakeline.operators.encounters import (
    closest_per_pair,
    with_participants,
    with_collision_flags,
)
from wakeline.operators.search import CollisionSearch
from wakeline.operators.validation import (
    first_failed_rule,
    is_valid,
    validation_conditions,
    valid_pings,
    with_typed_fields,
)
from wakeline.sources.archives import read_member_lines
from wakeline.sources.records import parse_fields, is_record


def audit_members(members: DataFrame, rules: KeepRules = DEFAULT_RULES) -> DataFrame:
    """Return the status, record count, valid record count and time range of each archive member."""
    lines = with_typed_fields(
        parse_fields(read_member_lines(members).withColumn("is_record", is_record()))
    )
    return lines.groupBy("archive", "member_name", "status").agg(
        count_if("is_record").alias("record_count"),
        count_if(is_valid(rules)).alias("valid_count"),
        F.min("unix_ts").alias("first_ts"),
        F.max("unix_ts").alias("last_ts"),
    )


def summarise_pings(pings: DataFrame, group_by: str | Column) -> DataFrame:
    """Return the ping count, distinct vessel count and time range for each value of `group_by`."""
    return pings.groupBy(group_by).agg(
        count("*").alias("ping_count"),
        count_distinct("mmsi").alias("vessel_count"),
        F.min("unix_ts").alias("first_ts"),
        F.max("unix_ts").alias("last_ts"),
    )


def _aggregate_step_totals(
    df: DataFrame,
    count_exprs: dict[str, Column],
    first_step_no: int,
    vessels_per_row: int = 1,
) -> DataFrame:
    """Return one row of totals per step, given aggregate expressions that count a vessel's rows at each step."""
    per_vessel = df.groupBy(col("mmsi").alias("vessel")).agg(
        *(expr.alias(step) for step, expr in count_exprs.items())
    )
    steps = [
        struct(
            lit(step_no).alias("step_no"),
            lit(step).alias("step_name"),
            coalesce((F.sum(step) / vessels_per_row).cast("long"), lit(0)).alias(
                "row_count"
            ),
            count(when(col(step) > 0, col("vessel"))).alias("vessel_count"),
        )
        for step_no, step in enumerate(count_exprs, first_step_no)
    ]
    return per_vessel.agg(array(*steps).alias("steps")).select(inline_outer("steps"))


def build_detection_funnel(
    feed: DataFrame,
    rules: KeepRules = DEFAULT_RULES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count the rows and vessels remaining after each step of the collision detection pipeline."""
    rule_names = list(validation_conditions(rules))
    failed_rule = col("broken_rule")
    validation_counts = {"input": count("*")} | {
        name: count_if(
            failed_rule.isNull() | failed_rule.isin(*rule_names[index + 1 :])
        )
        for index, name in enumerate(rule_names)
    }
    cleaning_counts = {
        "jump": F.sum("ping_count"),
        "movement": F.sum(when(col("is_moving"), col("ping_count"))),
    }
    downsampling_counts = {"minute_pings": count("*")}
    matching_counts = {
        "matches": F.sum("match_count"),
        "encounters": count("*"),
        "collisions": count_if("is_collision"),
    }

    search = CollisionSearch(valid_pings(feed, rules), thresholds, carry=())
    pairs = with_collision_flags(
        closest_per_pair(search.matches, match_count=count("*")), search.vessels
    )
    stages = (
        (
            feed.withColumn("broken_rule", first_failed_rule(rules)),
            validation_counts,
            1,
        ),
        (search.vessels, cleaning_counts, 1),
        (search.thinned, downsampling_counts, 1),
        (with_participants(pairs), matching_counts, 2),
    )
    totals, next_step_no = [], 1
    for df, count_exprs, vessels_per_row in stages:
        totals.append(
            _aggregate_step_totals(df, count_exprs, next_step_no, vessels_per_row)
        )
        next_step_no += len(count_exprs)
    return reduce(DataFrame.union, totals)
