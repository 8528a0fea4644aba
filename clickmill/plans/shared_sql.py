"""SQL fragments and common table expressions shared by multiple queries."""

VALID_CLICKS = "(SELECT * FROM click_log WHERE user_id IS NOT NULL AND click_timestamp IS NOT NULL)"

CLICK_DATE = "CAST(click_timestamp AT TIME ZONE 'UTC' AS DATE)"

PARSED_CLICK_LINES = r"""(
    SELECT *,
        CASE WHEN regexp_full_match(
                split_part(line, ',', 1), '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
            THEN TRY_CAST(split_part(line, ',', 1) AS TIMESTAMPTZ) END AS click_timestamp,
        nullif(nullif(split_part(line, ',', 2), ''), '\N') AS user_id
    FROM click_lines)"""

PEOPLE_RECORDS = """(
    SELECT *, string_split(line, ',')[1] AS name, string_split(line, ',')[2] AS age
    FROM people_lines
    WHERE line <> (SELECT arg_min(line, line_no) FROM people_lines))"""

MESSAGES_WITH_OBJECTS = """(
    SELECT * EXCLUDE (items),
        CASE WHEN len(list_filter(items, lambda it: json_type(it) IS DISTINCT FROM 'OBJECT')) = 0
            THEN items END AS objects
    FROM (
        SELECT *, CASE WHEN json_valid(msg_value) THEN
            CASE WHEN json_type(msg_value) = 'ARRAY' THEN json_extract(msg_value, '$[*]')
                ELSE [CAST(msg_value AS JSON)] END END AS items
        FROM topic_messages))"""

MESSAGE_DOCUMENTS = f"""(
    SELECT * EXCLUDE (objects), unnest(objects) AS document,
        generate_subscripts(objects, 1) AS position
    FROM {MESSAGES_WITH_OBJECTS})"""


def epoch_seconds_sql(time: str) -> str:
    """Build SQL that converts a timestamp to epoch seconds, rounded down."""
    return f"CAST(floor(epoch_us({time}) / 1000000) AS BIGINT)"


def json_text_sql(path: str, *json_types: str) -> str:
    """Build SQL that extracts a field of ``document`` as text.

    The result is NULL unless the field's DuckDB JSON type is in ``json_types``.
    """
    quoted_types = ", ".join(f"'{json_type}'" for json_type in json_types)
    return (
        f"CASE WHEN json_type(document, '$.{path}') IN ({quoted_types})"
        f" THEN json_extract_string(document, '$.{path}') END AS {path.split('.')[-1]}"
    )


def labelled_clicks_sql(
    clicks: str = "click_log",
    idle: int = 30,
    cap: int = 120,
    unit: int = 60,
    time: str = "click_timestamp",
    tiebreak: str = "user_id",
) -> str:
    """Build SQL that sessionizes clicks, finding successive session starts with a recursive CTE."""
    return f"""(
    WITH RECURSIVE ordered AS MATERIALIZED (
        SELECT *, row_number() OVER history AS place,
            ({epoch_seconds_sql(time)} - lag({epoch_seconds_sql(time)}) OVER history) // {unit} AS gap
        FROM {clicks} WHERE user_id IS NOT NULL AND {time} IS NOT NULL
        WINDOW history AS (PARTITION BY user_id ORDER BY {time}, {tiebreak})
    ), runs AS MATERIALIZED (
        SELECT *, count(*) FILTER (gap > {idle}) OVER history AS run,
            sum(coalesce(gap, 0)) OVER history AS elapsed
        FROM ordered WINDOW history AS (PARTITION BY user_id ORDER BY place)
    ), openers AS (
        SELECT user_id, run, place, elapsed FROM runs WHERE gap IS NULL OR gap > {idle}
        UNION ALL
        SELECT user_id, run, min(runs.place), min(runs.elapsed)
        FROM openers JOIN runs USING (user_id, run)
        WHERE runs.elapsed > openers.elapsed + {cap}
        GROUP BY user_id, run
    ), numbered AS (
        SELECT runs.*, openers.run IS NOT NULL AS is_session_start,
            count(openers.run) OVER (PARTITION BY user_id ORDER BY place) AS session_number
        FROM runs LEFT JOIN openers USING (user_id, place)
    )
    SELECT *, user_id || '-' || session_number AS session_id,
        CASE WHEN is_session_start THEN 0 ELSE gap END AS active_minutes,
        CAST(make_timestamp(epoch_us({time})) AS DATE) AS click_date
    FROM numbered)"""


def sessions_sql(labelled_clicks: str) -> str:
    """Build SQL that aggregates sessionized clicks to one row per session."""
    return f"""(
    SELECT user_id, session_number, min(click_timestamp) AS session_start,
        max(click_timestamp) AS session_end, count(*) AS clicks,
        CAST(sum(active_minutes) AS BIGINT) AS active_minutes, min(click_date) AS session_date,
        max(gap) FILTER (is_session_start) AS opening_gap
    FROM {labelled_clicks} GROUP BY user_id, session_number)"""


def connected_components_sql(nodes: str, edge_condition: str) -> str:
    """Build SQL that assigns each node to its connected component.

    ``edge_condition`` is a self-join condition on ``nodes``, aliased as ``one`` and ``other``.
    """
    return f"""(
    WITH RECURSIVE nodes AS MATERIALIZED {nodes},
    links AS MATERIALIZED (
        SELECT one.node AS member, other.node AS neighbour
        FROM nodes one JOIN nodes other ON {edge_condition}
    ), members AS (
        SELECT node, node AS member FROM nodes
        UNION SELECT node, neighbour FROM members JOIN links USING (member)
    )
    SELECT * FROM nodes JOIN (
        SELECT node, min(member) AS group_id, count(*) AS group_size FROM members GROUP BY node
    ) USING (node))"""


LABELLED_CLICKS = labelled_clicks_sql()
SESSIONS = sessions_sql(LABELLED_CLICKS)
TOTAL_MINUTES = "CAST(sum(active_minutes) AS BIGINT) AS active_minutes"
