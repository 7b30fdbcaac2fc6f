"""Data quality reports on source defects and on the effects of cleaning and enrichment joins."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlab.functions.json_text import parse_document
from liftlab.functions.numbers import sum_or_zero
from liftlab.functions.times import to_day, parse_timestamp, to_week_start
from liftlab.operators.enrichment import distinct_arm_labels, merchant_profiles
from liftlab.operators.joins import join_dimension
from liftlab.operators.lifecycle import aggregate_customer_weeks
from liftlab.operators.units import customer_totals
from liftlab.schemas import (
    ARMS,
    CONTROL,
    HIGH_PRICE_RANGES,
    LOW_PRICE_RANGES,
    ORDER,
    TARGET,
)


def check_table(
    df: DataFrame, table_name: str, key: str, checks: Mapping[str, Column]
) -> DataFrame:
    """Count a table's null keys, duplicate rows, duplicate keys and rows that fail each check.

    ``checks`` maps each check name to a condition that is true for failing rows. All checks share
    one scan, which aggregates by distinct row, then by key, then over the whole table.
    """
    checks = {"null_key": F.isnull(key), **checks}
    counts_by_key = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .select(
            key,
            "_copies",
            *(condition.alias(check) for check, condition in checks.items()),
        )
        .groupBy(key)
        .agg(
            F.expr("sum(_copies) AS total_rows"),
            F.expr("sum(_copies - 1) AS repeated_row"),
            F.expr(f"if(`{key}` IS NULL, 0, sum(_copies) - 1) AS repeated_key"),
            *(
                F.expr(f"sum(if(`{check}`, _copies, 0))").alias(check)
                for check in checks
            ),
        )
    )
    totals = counts_by_key.agg(
        *(sum_or_zero(f"`{name}`").alias(name) for name in counts_by_key.columns[1:])
    )
    return totals.unpivot("total_rows", None, "check_name", "failing_rows").select(
        F.lit(table_name).alias("table_name"),
        "check_name",
        "total_rows",
        "failing_rows",
    )


def _is_null_or_not_in(column: str, allowed: tuple[str, ...]) -> Column:
    return F.isnull(column) | ~F.col(column).isin(*allowed)


def source_quality_report(
    feed: DataFrame,
    assignments: DataFrame,
    restaurants: DataFrame,
    consumers: DataFrame,
) -> DataFrame:
    """Count the raw rows that fail each basic quality check in the four source tables."""
    order_checks = {
        "null_customer": F.isnull("customer_id"),
        "no_time": F.isnull(parse_timestamp("order_created_at")),
        "bad_amount": F.expr("order_total_amount IS NULL OR order_total_amount < 0"),
        "bad_items": F.isnull(parse_document("items", "array<string>")),
    }
    bad_price_range = _is_null_or_not_in(
        "price_range", LOW_PRICE_RANGES + HIGH_PRICE_RANGES
    )
    bad_arm = _is_null_or_not_in("is_target", ARMS)
    reports = [
        check_table(feed, "order_feed", "order_id", order_checks),
        check_table(assignments, "ab_test_ref", "customer_id", {"bad_arm": bad_arm}),
        check_table(
            restaurants, "restaurant", "id", {"bad_price_range": bad_price_range}
        ),
        check_table(consumers, "consumer", "customer_id", {}),
    ]
    return reduce(DataFrame.unionByName, reports)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row, non-null and exact distinct counts for every column of the given tables."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        renamed_df = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
        column_stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(column_name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count(column).alias("non_null"),
                F.countDistinct(column).alias("distinct_values"),
            )
            for column_name, column in zip(df.columns, renamed_df.columns)
        ]
        return renamed_df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return reduce(
        DataFrame.unionByName, (profile_table(*item) for item in tables.items())
    )


def order_version_audit(feed: DataFrame) -> DataFrame:
    """Report orders with two or more distinct versions and summarise how the versions differ.

    Most ids occur once, so a count over hashed ids filters them out before full rows are compared.
    Joining on the id itself would prevent Spark from splitting a skewed key, because it would
    preserve the join's partitioning for the downstream aggregations.
    """
    hashed = feed.dropna(subset="order_id").select(
        *ORDER.names, F.xxhash64("order_id").alias("hash")
    )
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1").select("hash")
    versions = (
        join_dimension(hashed, duplicate_hashes, ["hash"], "left_semi")
        .groupBy(*ORDER.names)
        .agg(F.count("*").alias("copies"))
        .withColumn("ordered_at", parse_timestamp("order_created_at"))
    )
    version_stats = versions.groupBy("order_id", "ordered_at", "customer_id").agg(
        F.expr("sum(copies) AS raw_rows"),
        F.expr("count(*) AS versions"),
        F.expr("min(order_total_amount) AS min_amount"),
        F.expr("max(order_total_amount) AS max_amount"),
    )
    # The latest timestamp is tied if it has multiple versions for one customer or multiple customers.
    valid_filter = "FILTER (WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL)"
    negated_time = "TIMESTAMP_NTZ '1970-01-01' - ordered_at"
    latest_max = f"(max(struct(ordered_at, customer_id, versions)) {valid_filter})"
    latest_min = f"(min(struct({negated_time}, customer_id)) {valid_filter})"
    return (
        version_stats.groupBy("order_id")
        .agg(
            F.expr("sum(raw_rows) AS raw_rows"),
            F.expr("sum(versions) AS versions"),
            F.countDistinct("customer_id").alias("customers"),
            F.countDistinct(to_week_start("ordered_at")).alias("weeks"),
            F.expr("min(min_amount) AS min_amount"),
            F.expr("max(max_amount) AS max_amount"),
            F.expr(
                f"""({latest_max}.versions > 1 OR {latest_max}.customer_id != {latest_min}.customer_id)
                    IS TRUE AS newest_is_tied"""
            ),
        )
        .filter("versions > 1")
    )


def assignment_conflicts(assignments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return customers in both arms or with an invalid arm label, with their order count and GMV."""
    conflicts = (
        assignments.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.expr(
                f"bool_or(is_target <=> '{TARGET}') AND bool_or(is_target <=> '{CONTROL}')"
            ).alias("in_both_arms"),
            F.bool_or(_is_null_or_not_in("is_target", ARMS)).alias("has_odd_label"),
            F.count("*").alias("assignment_rows"),
        )
        .filter("in_both_arms OR has_odd_label")
    )
    with_totals = conflicts.join(customer_totals(orders), "customer_id", "left")
    return with_totals.fillna(0, ["orders", "gmv"])


def enrichment_join_audit(
    orders: DataFrame,
    assignments: DataFrame,
    restaurants: DataFrame,
    consumers: DataFrame,
) -> DataFrame:
    """Count, per week, the orders that are unmatched or fanned out by the enrichment joins.

    Fan-out is computed from match counts, without materializing the duplicated rows.
    """
    customer_weeks = aggregate_customer_weeks(
        join_dimension(orders, merchant_profiles(restaurants), ["merchant_id"]),
        F.expr("count(*) AS orders"),
        F.expr("count_if(listings IS NULL) AS unlisted"),
        F.expr("count_if(listings > 1) AS listed_again"),
        F.expr("sum(coalesce(listings, 1)) AS listed_rows"),
        sum_or_zero("order_total_amount").alias("gmv"),
        sum_or_zero("order_total_amount * coalesce(listings, 1)").alias("listed_gmv"),
    )
    label_counts = (
        distinct_arm_labels(assignments)
        .groupBy("customer_id")
        .agg(F.count("*").alias("labels"))
    )
    known_customers = (
        consumers.select("customer_id").distinct().withColumn("is_known", F.lit(True))
    )
    return (
        customer_weeks.join(label_counts, "customer_id", "left")
        .join(known_customers, "customer_id", "left")
        .groupBy("week")
        .agg(
            F.expr("sum(orders) AS orders"),
            F.expr("sum(gmv) AS gmv"),
            F.expr("sum(if(labels IS NULL, orders, 0)) AS without_assignment"),
            F.expr("sum(if(is_known, 0, orders)) AS without_consumer"),
            F.expr("sum(unlisted) AS without_restaurant"),
            F.expr("sum(if(labels > 1, orders, listed_again)) AS multiplied"),
            F.expr("sum(listed_rows * coalesce(labels, 1)) AS enriched_rows"),
            F.expr("sum(listed_gmv * coalesce(labels, 1)) AS enriched_gmv"),
        )
    )


def late_arrival_profile(feed: DataFrame) -> DataFrame:
    """Summarise the delay between event time and ingestion time of raw rows, per ingestion date."""
    return (
        feed.select(
            "received_at", parse_timestamp("order_created_at").alias("ordered_at")
        )
        .withColumn(
            "delay", F.expr("timestampdiff(MICROSECOND, ordered_at, received_at) / 1e6")
        )
        .groupBy(to_day("received_at").alias("received_on"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(ordered_at IS NULL) AS without_time"),
            F.expr("count_if(delay < 0) AS early"),
            F.expr("count_if(delay > 3600) AS over_hour"),
            F.expr("count_if(delay > 86400) AS over_day"),
            F.count_if(
                to_week_start("received_at") > to_week_start("ordered_at")
            ).alias("in_later_week"),
            F.expr("max(delay) AS max_delay_seconds"),
        )
    )
