"""Forecast the next window's mean heart rate and the risk of an upcoming alert.

Both models are linear in the same features, which use only readings from before the window's end.
To avoid leakage, they are trained only on windows whose outcomes also fall entirely before the
holdout period.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.values import plausible_or_null
from wardpulse.operators.sustained import is_run_end
from wardpulse.operators.timeline import Timeline
from wardpulse.operators.windows import aggregate_windows, with_window_bounds
from wardpulse.settings import HIGH_HEART_RATE, Condition
from wardpulse.sources.scratch import materialise

_FEATURES = ("level", "rise", "recent_offset", "usual_offset", "elevated_share")

# Short and long lookback periods for the rolling features, in windows.
_RECENT_WINDOWS = 5
_BASELINE_WINDOWS = 30

# Enough regularisation to keep coefficients finite under collinearity or perfect separation.
_REG_PARAM = 1e-4


def forecast_next_window(
    readings: DataFrame, hold_out_from: datetime, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Return ``forecast_bpm`` and the actual next mean for each window with a direct successor."""
    current_mean = F.col("avg_heart_rate")
    timeline = _build_timeline(condition, ahead=1)
    featurized = _with_features(
        readings, condition, timeline, next_avg_heart_rate=timeline.at(1, current_mean)
    )
    examples = materialise(
        featurized.filter(F.col("next_avg_heart_rate").isNotNull()).select(
            condition.entity,
            "slot",
            current_mean,
            "next_avg_heart_rate",
            "fault_offset",
            *_FEATURES,
        )
    )

    feature_cols = (*_FEATURES, "fault_offset")
    train_df = _filter_outcomes_before(examples, hold_out_from, condition, horizon=1)
    forecast = current_mean
    if not train_df.isEmpty():
        delta = F.col("next_avg_heart_rate") - current_mean
        forecast += _fit_linear_predictor(
            LinearRegression(solver="normal"), train_df, feature_cols, delta
        )
    return _with_holdout_flag(examples, hold_out_from, condition).select(
        condition.entity,
        "window_start",
        "held_out",
        current_mean,
        "next_avg_heart_rate",
        forecast.alias("forecast_bpm"),
    )


def score_alert_risk(
    readings: DataFrame,
    hold_out_from: datetime,
    condition: Condition = HIGH_HEART_RATE,
    horizon_seconds: int = 600,
) -> DataFrame:
    """Return each non-elevated window's alert probability and actual outcome within the horizon."""
    horizon = condition.windows_in(horizon_seconds)
    timeline = _build_timeline(condition, ahead=horizon)
    featurized = _with_features(
        readings,
        condition,
        timeline,
        is_alert=is_run_end(timeline, condition.run_windows),
        alert_follows=timeline.count("is_alert", 1, horizon) > 0,
    )
    examples = materialise(
        featurized.filter(~F.col("elevated")).select(
            condition.entity, "slot", "alert_follows", *_FEATURES
        )
    )

    train_df = _filter_outcomes_before(examples, hold_out_from, condition, horizon)
    total_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("alert_follows")
    ).first()
    if 0 < positive_count < total_count:
        estimator = LogisticRegression(family="binomial", maxIter=50, tol=1e-4)
        risk = 1 / (
            1
            + F.exp(
                -_fit_linear_predictor(
                    estimator, train_df, _FEATURES, F.col("alert_follows")
                )
            )
        )
    else:
        risk = F.lit((positive_count + 1) / (total_count + 2))
    return _with_holdout_flag(examples, hold_out_from, condition).select(
        condition.entity,
        "window_start",
        "held_out",
        "alert_follows",
        risk.alias("risk_score"),
    )


def _build_timeline(condition: Condition, ahead: int) -> Timeline:
    lookback = max(_BASELINE_WINDOWS, condition.run_windows) - 1
    return Timeline(condition.entity, back=lookback, ahead=ahead)


def _with_features(
    readings: DataFrame, condition: Condition, timeline: Timeline, **outcomes: Column
) -> DataFrame:
    heart_rate = plausible_or_null("heart_rate")
    second = F.pmod(F.unix_seconds("event_time"), F.lit(condition.window_seconds)) + 1
    recency_weight = F.when(heart_rate.isNotNull(), (second * second).cast("double"))
    windows = aggregate_windows(
        readings,
        condition,
        sound_mean=F.avg(heart_rate),
        closing_mean=F.sum(heart_rate * recency_weight) / F.sum(recency_weight),
    )

    def offset_from_level(value: Column) -> Column:
        return F.coalesce(value - F.col("level"), F.lit(0.0))

    recent_frame, baseline_frame = (
        timeline.between(1 - size, 0) for size in (_RECENT_WINDOWS, _BASELINE_WINDOWS)
    )
    annotated = timeline.annotate(
        windows,
        recent_mean=F.avg("sound_mean").over(recent_frame),
        usual_mean=F.avg("sound_mean").over(baseline_frame),
        elevated_share=F.avg(F.col("elevated").cast("double")).over(baseline_frame),
        **outcomes,
    )
    level = F.coalesce(
        "sound_mean", "recent_mean", "usual_mean", F.lit(condition.threshold)
    )
    return annotated.withColumn("level", level).withColumns(
        {
            "rise": offset_from_level(F.col("closing_mean")),
            "recent_offset": offset_from_level(F.col("recent_mean")),
            "usual_offset": offset_from_level(F.col("usual_mean")),
            "fault_offset": offset_from_level(F.col("avg_heart_rate")),
        }
    )


def _filter_outcomes_before(
    df: DataFrame, cutoff: datetime, condition: Condition, horizon: int
) -> DataFrame:
    outcome_end = (F.col("slot") + 1 + horizon) * condition.window_seconds
    return df.filter(outcome_end <= cutoff.timestamp())


def _with_holdout_flag(
    df: DataFrame, cutoff: datetime, condition: Condition
) -> DataFrame:
    held_out = F.col("slot") * condition.window_seconds >= cutoff.timestamp()
    return with_window_bounds(df, condition.window_seconds).withColumn(
        "held_out", held_out
    )


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    feature_cols: tuple[str, ...],
    label: Column,
) -> Column:
    """Fit a linear model and return its linear predictor as a native column expression."""
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    examples = assembled.select("features", label.cast("double").alias("label"))
    model = estimator.setRegParam(_REG_PARAM).fit(examples)
    weights = model.coefficients.toArray().tolist()
    return sum(
        (F.col(name) * weight for name, weight in zip(feature_cols, weights)),
        model.intercept,
    )
