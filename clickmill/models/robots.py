"""Bot detection based on click timing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.times import DAY, MINUTE
from clickmill.models.logistic import fit_logistic_regression
from clickmill.operators.history import with_gaps
from clickmill.operators.session_rule import DEFAULT_RULE
from clickmill.operators.sessions import TIME, USER
from clickmill.sources.scratch import materialize

# Aggregates over a user's clicks. ``pace`` is the log of a within-session gap, and ``angle`` is the
# time of day in radians. Smoothing constants shrink users with few clicks toward human values.
_FEATURES = {
    "log_clicks": "ln(count(*))",
    "log_clicks_per_visit": "ln(count(*) / count_if(after_break))",
    "mean_pace": "(nvl(sum(pace), 0) + 4) / (count(pace) + 1)",
    "log_pace_variance": "ln((nvl(var_pop(pace), 0) * count(pace) + 2) / (count(pace) + 2))",
    "share_of_rapid_clicks": "count_if(gap_seconds <= 3) / (count(*) + 5)",
    "share_of_slow_clicks": "count_if(gap_seconds >= 300 AND NOT after_break) / (count(*) + 5)",
    "daily_rhythm": "hypot(avg(sin(angle)), avg(cos(angle)))",
}


def timing_features(clicks: DataFrame) -> DataFrame:
    """Compute per-user features for click volume, speed, regularity and time-of-day spread."""
    return (
        with_gaps(clicks.select(USER, TIME))
        .selectExpr(
            USER,
            "gap_seconds",
            f"nvl(gap_seconds > {DEFAULT_RULE.idle_minutes * MINUTE}, true) AS after_break",
            "IF(after_break, NULL, ln(nullif(gap_seconds, 0))) AS pace",
            f"2 * pi() * pmod(unix_seconds({TIME}), {DAY}) / {DAY} AS angle",
        )
        .groupBy(USER)
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in _FEATURES.items()])
    )


def score_robots(
    clicks: DataFrame, labels: DataFrame, holdout_start: date
) -> DataFrame:
    """Compute each user's ``robot_score``, training on labels reviewed before ``holdout_start``.

    ``label_set`` indicates whether the user's label was used for training (``train``), held out
    (``test``) or is missing (``none``).
    """
    users = materialize(timing_features(clicks).join(labels, USER, "left"))
    label_set = (
        F.when(F.isnull("is_robot"), "none")
        .when(F.col("reviewed_on") < holdout_start, "train")
        .otherwise("test")
    )
    score = fit_logistic_regression(
        users.filter(label_set == "train"), list(_FEATURES), "is_robot"
    )
    return users.select(USER, label_set.alias("label_set"), score.alias("robot_score"))
