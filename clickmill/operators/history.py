"""Gap, rank and position of each click per user. Clicks with a null user or time are dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.times import MINUTE, epoch_seconds, whole_minutes
from clickmill.operators.sessions import TIME, USER
from clickmill.operators.timeline import Timeline

# For row number limits up to this threshold, Spark applies the limit before the shuffle.
_WINDOW_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_gaps(
    clicks: DataFrame,
    *,
    user: str = USER,
    time: str = TIME,
    tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous_click`` and the gap since that click, all null for a user's first click.

    The gap is computed from timestamps truncated to seconds and returned as ``gap_seconds``,
    ``gap_fractional`` (fractional minutes) and ``gap_minutes`` (whole minutes).
    """
    timeline = Timeline.of(clicks, user, [time, *tiebreak]).with_previous(
        "previous_click", time
    )
    lagged = timeline.finish(repeats={"previous_click": F.col(time)})
    gap_seconds = epoch_seconds(lagged, time) - epoch_seconds(lagged, "previous_click")
    return lagged.withColumns(
        {
            "gap_seconds": gap_seconds,
            "gap_minutes": whole_minutes(gap_seconds).try_cast("int"),
            "gap_fractional": gap_seconds / MINUTE,
        }
    )


def with_rank(clicks: DataFrame, *, user: str = USER, time: str = TIME) -> DataFrame:
    """Add a 1-based ``click_rank``. Ties share a rank and leave a gap, as with SQL ``RANK``."""
    return Timeline.of(clicks, user, [time]).with_rank("click_rank").finish()


def nth_clicks(
    clicks: DataFrame, positions: Sequence[int], *, user: str = USER, time: str = TIME
) -> DataFrame:
    """Return each user's ``n``-th click time for ``n`` in ``positions``. Ties count separately."""
    times = clicks.select(user, time).filter(
        F.col(user).isNotNull() & F.col(time).isNotNull()
    )
    if max(positions) <= int(clicks.sparkSession.conf.get(_WINDOW_LIMIT_SETTING)):
        row_number = F.row_number().over(Window.partitionBy(user).orderBy(time))
        top_n = times.select(user, row_number.alias("n"), time).filter(
            F.col("n") <= max(positions)
        )
        return top_n.filter(F.col("n").isin(list(positions)))
    tie_counts = (
        with_rank(times, user=user, time=time).groupBy(user, time, "click_rank").count()
    )
    matched_positions = F.filter(
        F.lit(sorted(set(positions))),
        lambda n: (n - F.col("click_rank")).between(0, F.col("count") - 1),
    )
    return tie_counts.select(user, F.explode(matched_positions).alias("n"), time)
