"""Imputation of missing slot end times."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, isnull, least, lit, pmod

from slotbook.functions.numbers import MINUTES_PER_DAY, slot_minutes, within_one_day
from slotbook.operators.joins import splittable_join
from slotbook.schemas import SCHEDULE_KEY
from slotbook.sources.tables import Source, open_tables

# Width, in minutes, of the arrival windows used to group similar slots.
ARRIVAL_WINDOW = 120

# Fallback duration when there are no complete slots to train on.
DEFAULT_MINUTES = 480

HOLDOUT_MODULUS = 19


def predict_out_minutes(wanted: DataFrame, complete: DataFrame) -> DataFrame:
    """Add ``predicted_out_minute`` to the ``wanted`` slots, using ``complete`` as training data.

    The predicted duration is the trimmed mean (excluding the minimum and maximum) of slots with
    the same schedule and arrival window. Unlike a median, this avoids collecting each schedule's
    slots. If there are none, it falls back to the mean of all slots in that arrival window.
    """
    arrival_window = expr(f"int(in_minute DIV {ARRIVAL_WINDOW})")
    train_df = complete.withColumns(
        {"window": arrival_window, "minutes": slot_minutes()}
    )
    group_keys = [*SCHEDULE_KEY, "window"]
    trimmed_means = train_df.groupBy(*group_keys).agg(
        expr(
            "if(count(*) > 2, try_divide(sum(minutes) - min(minutes) - max(minutes), count(*) - 2),"
            " sum(minutes) / count(*)) AS typical"
        )
    )
    duration = F.round(
        coalesce("typical", _mean_by_window(train_df)[col("window")])
    ).cast("int")
    predicted = least(col("in_minute") + duration, lit(MINUTES_PER_DAY))
    joined = splittable_join(
        wanted.withColumn("window", arrival_window), trimmed_means, group_keys, "left"
    )
    return joined.select(*wanted.columns, predicted.alias("predicted_out_minute"))


def _mean_by_window(train_df: DataFrame) -> Column:
    """Return the mean duration for each of the day's twelve arrival windows, as an array."""
    mean_rows = train_df.rollup("window").agg(avg("minutes")).collect()
    means = dict(mean_rows)
    global_mean = means.get(None, float(DEFAULT_MINUTES))
    return lit(
        [
            means.get(window, global_mean)
            for window in range(MINUTES_PER_DAY // ARRIVAL_WINDOW)
        ]
    )


def slot_end_imputation(spark: SparkSession, source: Source) -> DataFrame:
    """Impute end times for slots that lack one and are therefore dropped from the daily facts.

    About one in 19 complete slots is held out from training and also scored. Its actual
    ``out_minute`` is returned with the prediction, so accuracy can be evaluated on every run.
    """
    slots = open_tables(spark, source).schedule_detail
    slots = slots.where(col("in_minute").between(0, MINUTES_PER_DAY - 1))
    split_bucket = pmod(
        pmod("schedule_key_id", HOLDOUT_MODULUS) + col("day_number"), HOLDOUT_MODULUS
    )
    is_holdout = split_bucket.eqNullSafe(0)
    return predict_out_minutes(
        wanted=slots.where(isnull("out_minute") | (within_one_day() & is_holdout)),
        complete=slots.where(within_one_day() & ~is_holdout),
    )
