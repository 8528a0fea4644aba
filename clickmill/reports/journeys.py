"""User journey reports: event transitions and funnels within sessions.

``events`` is a sessionized table with ``session_id``, ``ts``, ``event_id`` and ``event_type``.
Events with a null type are ignored. Both reports scan the input more than once, so materialize
it first.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.operators.dedup import with_duplicate_stats
from clickmill.operators.timeline import Timeline
from clickmill.sources.scratch import materialize


def event_transitions(events: DataFrame) -> DataFrame:
    """Count in-session transitions between event types, with their ``share`` per ``from_type``.

    ``from_type`` is null for the first event of a session.
    """
    order_by = ["ts", "event_id", "event_type"]
    typed = events.filter("event_type IS NOT NULL").select("session_id", *order_by)
    timeline = Timeline.of(typed, "session_id", order_by).with_previous(
        "from_type", "event_type"
    )
    from_total = F.sum(F.count("*")).over(Window.partitionBy("from_type"))
    return (
        timeline.finish(repeats={"from_type": F.col("event_type")})
        .groupBy("from_type", F.col("event_type").alias("to_type"))
        .agg(
            F.count("*").alias("transitions"),
            (F.count("*") / from_total).alias("share"),
        )
    )


def session_funnel(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Count the sessions that reach each event type in ``steps``, in strict time order.

    Other events may occur between steps. Each step reads only its own events, plus one row per
    session with the time the previous step was first reached.
    """
    step_counts = []
    reached = None
    for step_number, event_type in enumerate(steps, 1):
        matches = events.filter(F.col("event_type") == event_type).select(
            "session_id", "ts"
        )
        if reached is not None:
            combined = matches.distinct().unionByName(reached, allowMissingColumns=True)
            since = F.min("reached_at").alias("since")
            matches = with_duplicate_stats(
                combined, ["session_id"], "ts", [since]
            ).filter("ts > since")
        reached = materialize(
            matches.groupBy("session_id").agg(F.min("ts").alias("reached_at"))
        )
        step_counts.append(
            reached.agg(F.lit(step_number), F.lit(event_type), F.count("*"))
        )
    return reduce(DataFrame.union, step_counts).toDF("step", "event_type", "sessions")
