"""Predict which new placements are likely to end within their first 90 days."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, expr, lit, month, pmod, zeroifnull

from slotbook.functions.dates import to_day
from slotbook.operators.joins import splittable_join
from slotbook.plans.daily import AS_OF
from slotbook.plans.presence import WEEKDAY_MINUTES, weekday_minutes
from slotbook.schemas import PLACEMENT_KEY, SCHEDULE_KEY
from slotbook.scratch import materialize
from slotbook.sources.tables import Source, Tables, open_tables

EARLY_DAYS = 90
SUMMER_MONTHS = (6, 7, 8)

NUMERIC_FEATURES = ("summer_start", "unbooked", "booked_days", "booked_hours")

# Tenants are hashed into this many buckets to bound the model size regardless of tenant count.
TENANT_GROUPS = 256


def early_leaver_risk(
    spark: SparkSession, source: Source, run_ts: datetime = AS_OF, months_new: int = 5
) -> DataFrame:
    """Estimate the probability that each new placement ends early.

    A placement is new unless it began more than ``months_new`` months before the run's month. A
    logistic regression is trained on the older ones, using only features known on the first day:
    the tenant, the season and the first schedule's weekly bookings. ``left_early`` is the observed
    label, included for model evaluation.
    """
    placements = materialize(
        _placement_features(open_tables(spark, source)), "placement-features"
    )
    is_historical = to_day("first_start") < add_months(
        lit(run_ts.date().replace(day=1)), -months_new
    )
    historical_df = placements.where(is_historical)
    new_df = placements.where(~is_historical)
    columns = [*PLACEMENT_KEY, "first_start", "left_early"]
    total_count, leaver_count = historical_df.selectExpr(
        "count(*)", "count_if(left_early)"
    ).first()
    if leaver_count in (0, total_count):
        return new_df.select(
            *columns, lit((leaver_count + 1) / (total_count + 2)).alias("risk")
        )
    train_df = historical_df.groupBy(
        *NUMERIC_FEATURES, "tenant_group", expr("double(left_early) AS label")
    ).count()
    one_hot = (
        f"array_insert(array_repeat(0D, {TENANT_GROUPS - 1}), tenant_group + 1, 1D)"
    )
    features = array_to_vector(
        expr(f"concat(array({', '.join(NUMERIC_FEATURES)}), {one_hot})")
    )
    regression = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4)
    model = regression.fit(train_df.withColumn("features", features))
    return new_df.select(*columns, _risk_score_expr(model).alias("risk"))


def _risk_score_expr(model: LogisticRegressionModel) -> Column:
    """Convert the fitted model to a SQL expression, so scoring needs no feature vectors."""
    weights = model.coefficients.toArray().tolist()
    terms = [
        f"{weight}D * {feature}" for weight, feature in zip(weights, NUMERIC_FEATURES)
    ]
    tenant_effects = ", ".join(
        f"{weight}D" for weight in weights[len(NUMERIC_FEATURES) :]
    )
    log_odds = " + ".join(
        [f"{model.intercept}D", *terms, f"array({tenant_effects})[tenant_group]"]
    )
    return expr(f"1 / (1 + exp(-({log_odds})))")


def _placement_features(tables: Tables) -> DataFrame:
    outcomes = (
        tables.enrollment.dropna(subset=[*PLACEMENT_KEY, "start_date"])
        .groupBy(*PLACEMENT_KEY)
        .agg(
            F.min("start_date").alias("first_start"),
            expr(
                "count(end_date) = count(*)"
                f" AND max(end_date) < min(start_date) + INTERVAL {EARLY_DAYS} DAYS AS left_early"
            ),
        )
    )
    first_schedules = (
        tables.schedules.dropna(
            subset=[*PLACEMENT_KEY, "schedule_key_id", "applies_from"]
        )
        .groupBy(*PLACEMENT_KEY)
        .agg(
            expr(
                "min((applies_from, schedule_key_id)).schedule_key_id AS schedule_key_id"
            )
        )
    )
    first_schedules = materialize(first_schedules, "first-schedules")
    slots = tables.schedule_detail
    first_slots = splittable_join(slots, first_schedules, SCHEDULE_KEY, "left_semi")
    first_weeks = splittable_join(
        first_schedules, weekday_minutes(first_slots), SCHEDULE_KEY
    )
    booked_minutes = expr(" + ".join(WEEKDAY_MINUTES))
    booked_days = expr(" + ".join(f"int({day} > 0)" for day in WEEKDAY_MINUTES))
    return outcomes.join(first_weeks, list(PLACEMENT_KEY), "left").select(
        *outcomes.columns,
        pmod(F.hash("source_db"), TENANT_GROUPS).alias("tenant_group"),
        month("first_start").isin(*SUMMER_MONTHS).cast("int").alias("summer_start"),
        booked_minutes.isNull().cast("int").alias("unbooked"),
        zeroifnull(booked_days).alias("booked_days"),
        zeroifnull(F.round(booked_minutes / 60)).alias("booked_hours"),
    )
