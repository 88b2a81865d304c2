"""Cox regression of survival on each regulator's activity, all regulators at once.

A patient counts with a finite survival time and a status of 1 (event) or 0
(censored). Patients with equal times share a risk set.

The likelihood of one covariate is concave, so its maximum is found by
Newton steps kept inside a bracket. A step is one aggregation for all
regulators that still move: the values are summed by regulator and survival
time, then over all later times. A window thus holds one row per distinct
time, not per patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regflow.operators.statistics import chi_square_tail
from regflow.session import fresh_dir

# Newton steps double the number of right digits, so after a step this small the slope is exact to rounding.
_SMALL_STEP = 1e-9
# Longest step, in standard deviations of the activity: a long first step may overflow the exponential.
_LONGEST_STEP = 4.0


def _stored(df: DataFrame, name: str) -> DataFrame:
    location = fresh_dir(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def _counted_values(activity: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per regulator and counted patient: the mean of the distinct finite activities, as ``x``."""
    known = patients.where(F.col("pfs_status").isin(0, 1) & (F.abs("pfs_survival") < float("inf"))).select(
        "patient", F.col("pfs_survival").alias("time"), F.col("pfs_status").alias("event"))
    finite = activity.where(F.abs("activity") < float("inf")).select("regulator", "patient", "activity").distinct()
    return finite.groupBy("regulator", "patient").agg(F.avg("activity").alias("x")).join(known, "patient")


def _later_times():
    """Rows of the same regulator from its latest time down to this one."""
    return Window.partitionBy("regulator").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, 0)


def _with_maximum(values: DataFrame) -> DataFrame:
    """Regulators whose likelihood has a single finite maximum.

    It rises without end if every event has the greatest (or every one the
    smallest) activity of those at risk.
    """
    is_event = F.col("event") == 1
    by_time = values.groupBy("regulator", "time").agg(
        F.min("x").alias("least"), F.max("x").alias("most"),
        F.min(F.when(is_event, F.col("x"))).alias("least_event"), F.max(F.when(is_event, F.col("x"))).alias("most_event"))
    at_risk = by_time.withColumns({"least": F.min("least").over(_later_times()), "most": F.max("most").over(_later_times())})
    return at_risk.groupBy("regulator").agg(
        (F.bool_or(F.col("least_event") < F.col("most")) & F.bool_or(F.col("most_event") > F.col("least"))).alias("bounded")
    ).where("bounded").select("regulator")


def _newton_step(values: DataFrame, slopes: DataFrame) -> DataFrame:
    """Move each regulator's slope ``b`` towards the maximum; ``low`` and ``high`` bracket it once both are known."""
    weight = F.exp(F.col("b") * F.col("z"))
    by_time = values.join(slopes.select("regulator", "b"), "regulator").groupBy("regulator", "time").agg(
        F.sum(weight).alias("s0"), F.sum(weight * F.col("z")).alias("s1"), F.sum(weight * F.col("z") * F.col("z")).alias("s2"),
        F.sum("event").alias("events"), F.sum(F.col("event") * F.col("z")).alias("event_z"))
    at_risk = by_time.withColumns({name: F.sum(name).over(_later_times()) for name in ("s0", "s1", "s2")}).where("events > 0")
    mean = F.col("s1") / F.col("s0")
    slope = at_risk.groupBy("regulator").agg(
        F.sum(F.col("event_z") - F.col("events") * mean).alias("rise"),
        F.sum(F.col("events") * (F.col("s2") / F.col("s0") - mean * mean)).alias("bend"))

    moved = slopes.drop("bend", "step").join(slope, "regulator").withColumns({
        "low": F.when(F.col("rise") >= 0, F.col("b")).otherwise(F.col("low")),
        "high": F.when(F.col("rise") <= 0, F.col("b")).otherwise(F.col("high")),
    })
    newton = F.coalesce(F.try_divide("rise", F.when(F.col("bend") > 0, F.col("bend"))), F.signum("rise") * _LONGEST_STEP)
    to = F.col("b") + F.greatest(F.least(newton, F.lit(_LONGEST_STEP)), F.lit(-_LONGEST_STEP))
    outside = (to < F.col("low")) | (to > F.col("high"))
    target = F.when(outside, (F.col("low") + F.col("high")) / 2).otherwise(to)
    return moved.withColumn("to", target).select(
        "regulator", "deviation", F.col("to").alias("b"), "low", "high", "bend", F.abs(F.col("to") - F.col("b")).alias("step"))


def regulator_hazards(activity: DataFrame, patients: DataFrame, regulators: DataFrame) -> DataFrame:
    """Each regulator's hazard ratio for one unit more of activity, beside the one in ``regulators``.

    ``standard_error`` belongs to the ratio's logarithm, ``p_value`` to the
    hypothesis that activity doesn't matter. The three are NULL if the
    likelihood has no single finite maximum: without events, with equal
    activities, or if activity orders the events perfectly.
    """
    values = _stored(_counted_values(activity, patients), "hazard_values")
    spread = values.groupBy("regulator").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("deviation"))
    start = _stored(spread.join(_with_maximum(values), "regulator"), "hazard_slopes")
    scaled = _stored(values.join(start, "regulator").select(
        "regulator", "time", "event", ((F.col("x") - F.col("mean")) / F.col("deviation")).alias("z")), "hazard_scaled")

    missing = F.lit(None).cast("double")
    moving = start.select("regulator", "deviation", F.lit(0.0).alias("b"), missing.alias("low"), missing.alias("high"))
    found = start.select("regulator", "deviation", *(missing.alias(c) for c in ("b", "bend"))).limit(0)
    while not moving.isEmpty():
        slopes = _stored(_newton_step(scaled, moving), "hazard_slopes")
        settled = F.col("step") <= _SMALL_STEP * F.greatest(F.lit(1.0), F.abs("b"))
        found = found.unionByName(slopes.where(settled).select(*found.columns))
        moving = slopes.where(~settled)

    b, error = F.col("b") / F.col("deviation"), 1 / F.sqrt("bend") / F.col("deviation")
    ratios = found.select("regulator", F.exp(b).alias("hazard_ratio"), error.alias("standard_error"),
                          chi_square_tail(F.col("b") * F.col("b") * F.col("bend")).alias("p_value"))
    counts = values.groupBy("regulator").agg(F.count("*").alias("num_patients"), F.sum("event").cast("long").alias("num_events"))
    loaded = regulators.select("regulator", F.col("hazard_ratio").alias("loaded_hazard_ratio"))
    return counts.join(ratios, "regulator", "left").join(loaded, "regulator", "left").select(
        "regulator", "num_patients", "num_events", "hazard_ratio", "standard_error", "p_value", "loaded_hazard_ratio")
