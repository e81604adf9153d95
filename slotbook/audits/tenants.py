"""Audits of how cross-tenant joins and tenant name collation affect FTE."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull

from slotbook import schemas
from slotbook.functions.numbers import from_hundredths
from slotbook.plans.weighted import (
    FactWeights,
    sum_weights,
    build_period_weights,
    fact_periods,
)
from slotbook.sources.tables import Source, open_tables


def cross_tenant_fte(spark: SparkSession, source: Source) -> DataFrame:
    """Report FTE attributed to another tenant's school because roster join keys omit the tenant."""
    tables = open_tables(spark, source)
    weights = FactWeights.of(tables)
    cross_tenant_placements = weights.placements.where(
        "school_source_db IS DISTINCT FROM source_db"
    )
    weekly_weights = replace(weights, placements=cross_tenant_placements).weeks(
        tables.schedules
    )
    group_keys = ["source_db", "school_source_db", "school_id"]
    return (
        sum_weights(
            build_period_weights(weekly_weights, tables.calendar_days),
            *group_keys,
            "person_id"
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            count("person_id").alias("children"),
            from_hundredths(F.sum("hundredths")).alias("fte_sum"),
        )
    )


def normalized_tenant() -> Column:
    """Lowercase ``source_db`` and trim trailing spaces, independently of locale."""
    return expr("lower(rtrim(source_db) COLLATE UNICODE) COLLATE UTF8_BINARY")


def collated_tenant_fte(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each tenant's fact count and FTE under exact and normalized name matching.

    Normalized matching ignores case and trailing spaces, as a database server with a
    case-insensitive collation would.
    """
    tables = open_tables(spark, source)
    collated_tables = tables.replace(
        **{
            name: tables[name].withColumn("source_db", normalized_tenant())
            for name, schema in schemas.STAGING.items()
            if "source_db" in schema.names
        }
    )
    collated_totals = sum_weights(
        fact_periods(collated_tables), col("source_db").alias("tenant")
    )
    exact_totals = sum_weights(
        sum_weights(fact_periods(tables), "source_db"),
        normalized_tenant().alias("tenant"),
    )
    exact_totals = exact_totals.toDF("tenant", "exact_rows", "exact_hundredths")
    return collated_totals.join(exact_totals, "tenant", "left").select(
        "tenant",
        zeroifnull("exact_rows").alias("exact_rows"),
        from_hundredths(zeroifnull("exact_hundredths")).alias("exact_fte"),
        col("fact_rows").alias("collated_rows"),
        from_hundredths("hundredths").alias("collated_fte"),
    )
