"""Tests for exact and fuzzy deduplication, using synthetic people and restaurant records."""

import random
from collections import Counter

from pyspark.sql import functions as F

from clickmill import dedup_by_key
from clickmill.operators.components import with_connected_components
from clickmill.operators.dedup import with_duplicate_stats
from clickmill.reports import people, restaurants
from tests import brute_force
from tests.samples import count_rows, make_df, create_lines_df

HEADER = "Name,Age,Location"


def test_dedup_keeps_one_complete_row_per_key(spark):
    df = make_df(
        spark,
        [
            ("a", 2, "x"),
            ("a", 1, "z"),
            ("a", 1, "z"),
            ("A", 3, None),
            (None, 5, "p"),
            (None, 4, "q"),
        ],
        "key STRING, place INT, note STRING",
    )
    assert count_rows(dedup_by_key(df, ["key"], ["place"])) == Counter(
        [("a", 1, "z"), ("A", 3, None), (None, 4, "q")]
    )
    assert count_rows(dedup_by_key(df, ["key"]), "key") == Counter(
        [("a",), ("A",), (None,)]
    )


def test_duplicate_stats_are_added_to_all_rows_with_hot_or_null_keys(spark):
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    stats_df = with_duplicate_stats(df, ["key"], "id", [F.min("id").alias("least")])
    assert count_rows(stats_df, "key_rows", "least") == {
        (3000, 0): 3000,
        (3000, 2): 3000,
        (None, None): 3000,
    }


def test_normalized_keys_ignore_case_spacing_unicode_form_and_leading_zeros(spark):
    equivalent_lines = [
        "Zo\u00eb Quill,07,a",
        " ZOE\u0308   quill , 7 ,b",
        "zo\u00eb quill,007",
    ]
    other_lines = [
        "Zoe Quill,7",
        "Zo\u00eb\tQuill,7",
        "Vim,000",
        "vim,0",
        "Vim,07x",
        "Vim,7x",
        "",
        " ,",
        HEADER,
    ]
    result_df = people.dedup_normalized(
        create_lines_df(spark, [HEADER, *equivalent_lines, *other_lines])
    )
    assert count_rows(result_df, "line", "line_count").keys() == {
        (equivalent_lines[0], 3),
        ("Zoe Quill,7", 1),
        ("Zo\u00eb\tQuill,7", 1),
        ("Vim,000", 2),
        ("Vim,07x", 1),
        ("Vim,7x", 1),
        ("", 2),
    }


def test_report_compares_each_duplicate_with_retained_line(spark):
    lines = [
        HEADER,
        "Vim,7,Orl",
        "Vim",
        "Vim,7,Orl,extra",
        "Vim,7",
        "Vim,",
        "Vim",
        HEADER,
    ]
    assert count_rows(
        people.duplicate_report(create_lines_df(spark, lines))
    ).keys() == {
        (4, "Vim", "7", 2, True, False),
        (5, "Vim", "7", 2, False, True),
        (7, "Vim", None, 3, False, False),
    }


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(120)] + [
        (node, 260) for node in range(200, 300)
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(90)]
    edge_set = set(edges)
    expected = brute_force.groups(
        {node: node for node in range(500)}, lambda a, b: {(a, b), (b, a)} & edge_set
    )
    components_df = with_connected_components(
        spark.range(500), "id", make_df(spark, edges, "a BIGINT, b BIGINT")
    )
    assert count_rows(components_df) == Counter(
        (node, *component) for node, component in expected.items()
    )


def test_near_duplicate_people_match_brute_force(spark):
    rng = random.Random(6)
    names = [
        "".join(rng.choices("abcdB\u00e9\U0001f35c ", k=rng.randint(1, 7)))
        for _ in range(500)
    ]
    names += ["x" * 300, "x" * 150 + "y" + "x" * 149]
    lines = [
        HEADER,
        *(f"{name},{rng.choice(['1', '01'])}" for name in names),
        ",1",
        "a,",
        "a",
        "",
    ]
    first_line_by_key = {}
    for line_no, line in enumerate(lines[1:-4], 2):
        first_line_by_key.setdefault(tuple(line.split(",")), line_no)

    def is_near_duplicate(left, right):
        if left[1] != right[1] or abs(len(left[0]) - len(right[0])) > 1:
            return False
        return brute_force.edit_distance(left[0].lower(), right[0].lower()) <= 1

    expected = brute_force.groups(
        {line_no: key for key, line_no in first_line_by_key.items()}, is_near_duplicate
    )
    result_df = people.near_duplicate_groups(create_lines_df(spark, lines))
    assert count_rows(result_df) == Counter(
        (*key, *expected[line_no]) for key, line_no in first_line_by_key.items()
    )


def test_restaurant_duplicate_groups_match_brute_force(spark):
    rng = random.Random(7)
    degrees_per_metre = 1 / 111_195

    def generate_places(name, longitude, latitude, jitter_metres, count):
        def random_offset():
            return rng.uniform(-jitter_metres, jitter_metres) * degrees_per_metre

        return [
            (
                name,
                (
                    (longitude + random_offset() + 180) % 360 - 180,
                    latitude + random_offset(),
                ),
            )
            for _ in range(count)
        ]

    places = generate_places("Sparse", 12, 48, 1200, 250) + generate_places(
        " sparse ", 12, 48, 1200, 50
    )
    places += generate_places("Date line", 180, -3, 400, 60)
    places += [
        ("Pole", (rng.uniform(-180, 180), 90 - rng.uniform(0, 500) * degrees_per_metre))
        for _ in range(60)
    ]
    places += generate_places("Sparse", 12, 48, 0, 40)
    # Separate dense clusters by about the distance threshold to force bounding box splits.
    for step in range(10):
        name = f"Crowd {step}"
        places += generate_places(name, 30, 0, 10, 60) + generate_places(
            name, 30, (118.5 + step / 5) * degrees_per_metre, 10, 60
        )
    invalid_places = [
        ("Nil", (0.0, 0.0)),
        ("Far", (181.0, 0.0)),
        ("Half", (None, 1.0)),
        ("Bare", ()),
    ]
    invalid_places += [
        ("Odd", (float("nan"), 1.0)),
        (None, (1.0, 1.0)),
        (" ", (1.0, 1.0)),
    ]

    listings = {f"r{index}": place for index, place in enumerate(places)}
    expected = brute_force.groups(
        listings,
        lambda left, right: left[0].strip().lower() == right[0].strip().lower()
        and brute_force.haversine_metres(left[1], right[1]) <= 100,
    )
    for index, place in enumerate(invalid_places * 2):
        listings[f"s{index}"], expected[f"s{index}"] = place, (f"s{index}", 1)
    documents = [
        (key, {"coord": coord}, None, None, name)
        for key, (name, coord) in listings.items()
    ]
    result_df = restaurants.find_duplicate_groups(
        make_df(spark, documents, "restaurant_docs")
    )
    assert count_rows(result_df) == Counter(
        (key, *group) for key, group in expected.items()
    )
    assert {60, 120} <= {size for _, size in expected.values()}
