"""Tests for the people and restaurant batch jobs, using synthetic records."""

from collections import Counter

from clickmill.cli import main
from clickmill.jobs import people, restaurants
from clickmill.reports.restaurants import flatten, nest_rows, preview
from clickmill.sources.datasets import RESTAURANT_SCHEMA
from clickmill.sources.documents import JsonFolder
from tests.samples import at, count_rows, make_df, create_lines_df

HEADER = "Name,Age,Location"


def extract(spark, *row_overrides):
    """Build a restaurant extract with one row per dict of overrides to a valid default record."""
    defaults = {
        "restaurant_id": "r1",
        "building": "4",
        "longitude": -73.5,
        "latitude": 40.25,
        "street": "Quill Lane",
        "zipcode": "00501",
        "borough": "Orl",
        "cuisine": "Soup",
        "name": "Vim",
        "updated_at": at(0),
    }
    rows = [
        (row_no, *(defaults | overrides).values())
        for row_no, overrides in enumerate(row_overrides)
    ]
    return make_df(spark, rows, "restaurant_rows")


def test_dedup_people_keeps_first_line_per_raw_key(spark, tmp_path):
    source_dir = tmp_path / "people"
    output_path = str(tmp_path / "kept")
    source_dir.mkdir()
    (source_dir / "1.csv").write_text(
        f"{HEADER}\nVim,21,Orl\nVim\n\nvim,21,Orl\nVim,21,Ask\n"
    )
    (source_dir / "2.csv").write_text(
        f"{HEADER}\nVim,21,Aal\nVim,021,Aal\nVim,\nVim\n\n{HEADER.lower()}\n"
    )
    main(["dedup-people", str(source_dir), output_path])
    expected_lines = [
        "Vim,21,Orl",
        "Vim",
        "",
        "vim,21,Orl",
        "Vim,021,Aal",
        "Vim,",
        HEADER.lower(),
    ]
    assert count_rows(spark.read.text(output_path)) == Counter(
        (line,) for line in expected_lines
    )


def test_load_people_parses_quoted_fields_and_quarantines_invalid_lines(
    spark, tmp_path, table_name
):
    long_name = 'a""' * 20_000
    # Synthetic records, some of them deliberately corrupted.
    expected_by_line = {
        '"Quill, ""Vim""","007", Orl': ('Quill, "Vim"', 7, " Orl", "ok"),
        f'"{long_name}",1,""': ('a"' * 20_000, 1, None, "ok"),
        "Vim,1234,Orl": ("Vim", None, "Orl", "incomplete"),
        "Vim,\u0663,Orl": ("Vim", None, "Orl", "incomplete"),
        '"",3,': (None, 3, None, "incomplete"),
    }
    expected_by_line |= dict.fromkeys(
        ["", "Vim,3", "Vim,3,Orl,", 'V"im,3,Orl', '"Vim" ,3,Orl'],
        (None, None, None, "malformed"),
    )
    for _ in range(2):
        records_df = people.load_people_records(
            create_lines_df(spark, [HEADER, *expected_by_line]),
            table_name,
            str(tmp_path / "good"),
            str(tmp_path / "bad"),
        )
    assert count_rows(records_df.drop("line_no")) == Counter(expected_by_line.values())
    assert count_rows(spark.table(table_name), "age") == Counter([(7,), (1,)])
    assert count_rows(spark.read.parquet(str(tmp_path / "bad")), "line") == Counter(
        (line,) for line in list(expected_by_line)[2:]
    )


def test_upsert_people_reuses_first_header_and_is_idempotent(spark, table_name):
    table = people.get_or_create_people_table(spark, table_name)
    batches = [[], [HEADER, "Vim,21,Orl", "Vim"], ["Vim,21,Ask", HEADER, "Vim", "Vim,"]]
    for batch_id in (0, 1, 2, 1):
        people.upsert_people(
            create_lines_df(spark, batches[batch_id], first=10 * batch_id),
            str(batch_id),
            table,
        )
    assert count_rows(people.read_people(table)) == Counter(
        [
            ("Vim", "21", "Vim,21,Orl", "Vim,21,Ask", 2),
            ("Vim", None, "Vim", "Vim", 2),
            ("Vim", "", "Vim,", "Vim,", 1),
        ]
    )


def test_export_overwrites_and_append_adds_documents(spark, tmp_path, capsys):
    source_path = str(tmp_path / "extract")
    collection = JsonFolder(str(tmp_path / "collection"))
    edge_case = {
        "restaurant_id": None,
        "name": 'Caf\u00e9\n"\U0001f35c"',
        "longitude": float("inf"),
        "latitude": None,
    }
    extract(spark, {}, {}, edge_case).write.parquet(source_path)
    for command, expected_count in [("export", 3), ("append", 6), ("export", 3)]:
        main([f"{command}-restaurants", source_path, collection.path])
        assert collection.read(spark, RESTAURANT_SCHEMA).count() == expected_count
    assert "Soup" in capsys.readouterr().out
    stored_df = flatten(collection.read(spark, RESTAURANT_SCHEMA))
    assert count_rows(
        stored_df, "restaurant_id", "name", "zipcode", "longitude", "latitude"
    ) == {
        ("r1", "Vim", "00501", -73.5, 40.25): 2,
        (None, edge_case["name"], "00501", None, None): 1,
    }


def test_invalid_rows_are_quarantined_once_with_all_validation_errors(spark, tmp_path):
    extract_df = extract(
        spark,
        {"longitude": 180.0, "latitude": -90.0},
        {"restaurant_id": "twice", "zipcode": "12345\n"},
        {"restaurant_id": "twice", "latitude": float("nan")},
        {"restaurant_id": "", "name": "  ", "longitude": 0.0, "latitude": 0.0},
        {"restaurant_id": ""},
    )
    collection = JsonFolder(str(tmp_path / "clean"))
    quarantine_path = str(tmp_path / "bad")
    errors_df = restaurants.validate_restaurants(
        extract_df, collection, quarantine_path
    )
    assert count_rows(collection.read(spark, RESTAURANT_SCHEMA), "restaurant_id") == {
        ("r1",): 1
    }
    assert {
        row.row_no: row.problems
        for row in spark.read.parquet(quarantine_path).collect()
    } == {
        1: ["repeated_id", "bad_zipcode"],
        2: ["repeated_id", "bad_coord"],
        3: ["no_id", "no_name", "bad_coord"],
        4: ["no_id"],
    }
    assert errors_df.count() == 8


def test_sync_restaurants_is_idempotent(spark, table_name):
    table = restaurants.get_or_create_restaurant_table(spark, table_name)
    table.append(
        nest_rows(extract(spark, {}, {"restaurant_id": "r2"}, {"restaurant_id": "r3"}))
    )
    extract_df = extract(
        spark,
        {},
        {"name": "Undated", "updated_at": None},
        {"restaurant_id": "r2", "name": "Tied, but listed first"},
        {"restaurant_id": "r2", "name": "vim", "borough": None},
        {"restaurant_id": "r4", "latitude": float("nan")},
        {"restaurant_id": None},
    )
    assert count_rows(restaurants.sync_restaurants(extract_df, table)).keys() == {
        ("r1", "keep", ""),
        ("r2", "update", "borough,name"),
        ("r3", "delete", ""),
        ("r4", "insert", ""),
    }
    assert count_rows(restaurants.sync_restaurants(extract_df, table), "action") == {
        ("keep",): 3
    }


def test_preview_orders_ids_by_code_point(spark):
    documents_df = nest_rows(
        extract(
            spark,
            *({"restaurant_id": key} for key in ["\U0001f35c", "b", "\uff21", "B"]),
        )
    )
    assert count_rows(preview(documents_df, 3), "position", "restaurant_id").keys() == {
        (1, "B"),
        (2, "b"),
        (3, "\uff21"),
    }
