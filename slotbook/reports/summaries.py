"""Summary statistics over large inputs, for sizing a run and configuring the hour bands."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    zeroifnull,
)

from slotbook.functions.numbers import minutes_to_hours
from slotbook.operators.selection import rows_at
from slotbook.plans.weighted import sum_weights, fact_periods
from slotbook.sinks.parquet import output_table
from slotbook.sources.tables import Source, Tables, open_tables

# Sketches of 2^14 registers have a relative standard error of about 0.8%.
SKETCH_LG_REGISTERS = 14

PERCENTILES = (10, 50, 90, 99)


def monthly_child_sketches(tables: Tables) -> DataFrame:
    """Build a HyperLogLog sketch of the children with facts, per tenant and month."""
    tenant_month_key = ["source_db", "service_month"]
    return (
        fact_periods(tables)
        .where("person_id IS NOT NULL")
        .withColumnRenamed("period_start", "service_month")
        .select(*tenant_month_key, "person_id")
        .distinct()
        .groupBy(*tenant_month_key)
        .agg(hll_sketch_agg("person_id", SKETCH_LG_REGISTERS).alias("sketch"))
    )


def children_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate each tenant's distinct children by month, year and overall."""
    month = col("service_month").cast("string")
    periods = array(
        month.substr(1, len("yyyy-MM")), month.substr(1, len("yyyy")), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("source_db", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("children"))
    )


def approx_children_served(
    spark: SparkSession, source: Source, sketch_path: str | None = None
) -> DataFrame:
    """Estimate the distinct children each tenant serves per month, per year and overall.

    The monthly sketches are written to ``sketch_path`` so other periods can be derived later.
    """
    table = output_table(spark, sketch_path, "child-sketches")
    table.overwrite(monthly_child_sketches(open_tables(spark, source)))
    return children_by_period(table.read())


def approx_fact_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Count the facts each tenant will load, to size a run or catch a row explosion early.

    Sums the schedule weights without building any fact rows. The count is exact.
    """
    tables = open_tables(spark, source)
    tenants = tables.schedules.select("source_db").dropna().distinct()
    return tenants.join(
        sum_weights(fact_periods(tables), "source_db"), "source_db", "left"
    ).select("source_db", zeroifnull("fact_rows").alias("estimated_rows"))


def approx_hours_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute slot duration percentiles per tenant and weekday.

    Durations are whole minutes, so a histogram is both exact and smaller than a quantile sketch.
    """
    group_cols = ["source_db", "day_number"]
    histogram = (
        open_tables(spark, source)
        .schedule_detail.dropna(subset=["in_minute", "out_minute"])
        .groupBy(*group_cols, minutes_to_hours().alias("hours"))
        .count()
    )
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("count").over(
                Window.partitionBy(*group_cols).orderBy("hours")
            ),
            "slot_rows": F.sum("count").over(Window.partitionBy(*group_cols)),
        }
    )
    return cumulative_counts.groupBy(*group_cols, "slot_rows").agg(
        *(
            expr(f"min(hours) FILTER (WHERE 100 * so_far >= {p} * slot_rows) AS p{p}")
            for p in PERCENTILES
        )
    )


def frequent_slot_times(
    spark: SparkSession, source: Source, min_share: float = 0.0015
) -> DataFrame:
    """Return the (arrival, departure) time pairs found in at least ``min_share`` of the slots."""
    time_cols = ["in_minute", "out_minute"]
    counts = (
        open_tables(spark, source)
        .schedule_detail.dropna(subset=time_cols)
        .groupBy(*time_cols)
        .agg(count("*").alias("slot_rows"))
    )
    return counts.where(
        col("slot_rows") >= min_share * counts.agg(F.sum("slot_rows")).scalar()
    )


def landmark_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the key and departure time of the first two, middle and last slots in sort order."""
    slots = open_tables(spark, source).schedule_detail
    row_count = slots.count()
    sort_cols = [
        "source_db",
        "schedule_key_id",
        "day_number",
        "in_minute",
        "out_minute",
    ]
    selected_slots = rows_at(
        slots, [0, 1, row_count // 2, row_count - 1, row_count], sort_cols
    )
    return selected_slots.select("row_position", "schedule_key_id", "out_minute")
