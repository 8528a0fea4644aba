"""Brute-force reference implementations that compute expected test results."""

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from typing import NamedTuple

from clickmill import SessionRule


class Click(NamedTuple):
    user_id: str
    click_timestamp: datetime
    session_number: int
    is_session_start: bool
    earned: int
    session_time: int


def group_click_times_by_user(clicks: Iterable[tuple]) -> dict[str, list[datetime]]:
    """Return each user's click timestamps in ascending order."""
    timestamps_by_user = defaultdict(list)
    for user, timestamp in sorted(click for click in clicks if None not in click):
        timestamps_by_user[user].append(timestamp)
    return timestamps_by_user


def seconds_between(start: datetime, end: datetime) -> int:
    return int(
        (end.replace(microsecond=0) - start.replace(microsecond=0)).total_seconds()
    )


def label(clicks: Iterable[tuple], rule: SessionRule = SessionRule()) -> list[Click]:
    """Apply the session rule one click at a time."""
    labelled_clicks = []
    for user, timestamps in group_click_times_by_user(clicks).items():
        session_number = session_time = 0
        for previous, timestamp in itertools.pairwise([None, *timestamps]):
            gap = (
                math.inf
                if previous is None
                else seconds_between(previous, timestamp) // rule.unit
            )
            is_start = gap > rule.idle or session_time + gap > rule.cap
            session_number, session_time, added_time = (
                (session_number + 1, 0, 0)
                if is_start
                else (session_number, session_time + gap, gap)
            )
            labelled_clicks.append(
                Click(
                    user, timestamp, session_number, is_start, added_time, session_time
                )
            )
    return labelled_clicks


def sessions(clicks: Iterable[tuple], rule: SessionRule = SessionRule()) -> list[tuple]:
    """Return (user, start, end, click count, active time) for each session."""
    grouped = itertools.groupby(
        label(clicks, rule), lambda click: (click.user_id, click.session_number)
    )
    session_clicks = [list(group) for _, group in grouped]
    return [
        (
            rows[0].user_id,
            rows[0].click_timestamp,
            rows[-1].click_timestamp,
            len(rows),
            rows[-1].session_time,
        )
        for rows in session_clicks
    ]


def compute_daily_totals(
    clicks: Iterable[tuple], rule: SessionRule = SessionRule()
) -> Counter:
    """Return (user, date, session count, active minutes) for each user and date."""
    totals = defaultdict(lambda: [0, 0])
    for click in label(clicks, rule):
        day_totals = totals[click.user_id, click.click_timestamp.date()]
        day_totals[0] += click.is_session_start
        day_totals[1] += click.earned
    return Counter((*key, *metrics) for key, metrics in totals.items())


def groups(nodes: dict, has_edge: Callable) -> dict:
    """Map each node to its connected component's (smallest node, size), comparing all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in itertools.combinations(nodes, 2):
        if components[left] is not components[right] and has_edge(
            nodes[left], nodes[right]
        ):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {
        node: (min(component), len(component)) for node, component in components.items()
    }


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right, 1):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j] + 1,
                    prev_costs[j - 1] + (left_char != right_char),
                )
            )
    return costs[-1]


def haversine_metres(point1: tuple, point2: tuple) -> float:
    """Return the haversine distance in metres between two (longitude, latitude) pairs."""
    (lon1, lat1), (lon2, lat2) = (
        map(math.radians, point) for point in (point1, point2)
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term)))
    )
