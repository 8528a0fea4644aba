"""Define the session rule and apply it to one day of a user's clicks.

The rule works on *steps*: consecutive clicks of a user within one clock minute. A step is either a
single click or all the clicks in that minute.

Detecting an idle timeout needs only the previous step. The length cap is sequential because it
resets at each split, which no window function can express. ``session_days`` therefore folds each
day's gaps once, in order, to find the *cap splits* and the day's opening state. Given those, the
labels are running sums.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickmill.functions.times import MINUTE

# A user's state after a click, sufficient to label later clicks without reading earlier ones.
STATE = "session_state"
STATE_TYPE = "struct<last_second:bigint,session_number:bigint,session_time:bigint>"
# The epoch seconds within a day at which the length cap starts a new session.
CAP_SPLIT_POINTS = "_strikes"


@dataclass(frozen=True)
class SessionRule:
    """The idle timeout and length cap that define session boundaries.

    A click's gap is the time since the user's previous click, with both truncated to seconds. A
    click starts a session if it is the user's first, if the gap exceeds ``idle_minutes``, or if the
    gap would take the session's active time beyond ``cap_minutes``. A session's first click adds no
    active time; every other click adds its gap. Gaps are measured in whole minutes, or in seconds
    if ``wall_clock`` is set.
    """

    idle_minutes: int = 30
    cap_minutes: int = 120
    wall_clock: bool = False

    def __post_init__(self) -> None:
        if self.idle_minutes < 1 or self.cap_minutes < 1:
            raise ValueError("Session limits must be at least one minute")

    @property
    def unit(self) -> int:
        """The unit of gaps and active time, in seconds."""
        return 1 if self.wall_clock else MINUTE

    @property
    def idle(self) -> int:
        """The idle limit, in multiples of ``unit``."""
        return self.idle_minutes * MINUTE // self.unit

    @property
    def cap(self) -> int:
        """The length cap, in multiples of ``unit``."""
        return self.cap_minutes * MINUTE // self.unit

    @property
    def active_column(self) -> str:
        """The name of the active time column."""
        return "active_seconds" if self.wall_clock else "active_minutes"


DEFAULT_RULE = SessionRule()


class Step(NamedTuple):
    """SQL expressions for the epoch seconds of a step's first and last click."""

    first: str
    last: str


def closing_state(last_second: Column) -> Column:
    """Return an aggregate expression for the state after a group's last labelled step."""
    return F.max(
        F.struct(last_second.alias("last_second"), "session_number", "session_time")
    )


def apply_session_rule(
    steps: DataFrame,
    step: Step,
    rule: SessionRule,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``session_number``, ``is_session_start``, active time and cumulative ``session_time``.

    ``keys`` identify a full or partial day. Each step must carry that day's cap splits
    (``_strikes``) and opening ``session_state``. Results describe the session that is open at the
    end of the step. All windows share one partitioning and ordering, so only one sort is needed.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    gap = f"({step.first} - coalesce(_previous, {STATE}.last_second)) DIV {rule.unit}"
    is_start = f"_gap > {rule.idle} OR _gap > 0 AND _is_struck"
    flagged = (
        # Look up cap splits before the sort, which would otherwise buffer the array for every step.
        steps.selectExpr(
            "*", f"array_contains({CAP_SPLIT_POINTS}, {step.first}) AS _is_struck"
        )
        .withColumn("_previous", F.expr(f"lag({step.last})").over(window))
        .selectExpr("*", f"{gap} AS _gap")
        .selectExpr("*", f"IF({is_start}, {step.first}, NULL) AS _opens")
    )

    active_time = f"""IF(_opens IS NULL, _gap + ({step.last} - {step.first}) DIV {rule.unit},
        ({step.last} - _opens) DIV {rule.unit})"""
    running_totals = {
        "_opened": _running_aggregate("count(_opens)", window),
        "_total": _running_aggregate(f"sum({active_time})", window),
    }
    origin = _running_aggregate(
        f"max(IF(_opens IS NULL, NULL, _total - {active_time}))", window
    )
    session_time = F.col("_total") - F.coalesce(
        origin, F.expr(f"-{STATE}.session_time")
    )
    return flagged.withColumns(running_totals).select(
        *[
            column
            for column in steps.columns
            if column not in (STATE, CAP_SPLIT_POINTS)
        ],
        F.expr(f"{STATE}.session_number + _opened AS session_number"),
        F.expr("_opens IS NOT NULL AS is_session_start"),
        F.expr(f"{active_time} AS {rule.active_column}"),
        session_time.alias("session_time"),
    )


def _running_aggregate(aggregate_sql: str, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.expr(aggregate_sql).over(running_window)
