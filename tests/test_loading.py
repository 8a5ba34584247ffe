"""Tests for raw text parsing and the tables written by a bulk load."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from tallymark import FLAT, STRICT, Store, read_book
from tallymark.functions.parsing import type_problem, parse_field
from tallymark.model import ASSIGNMENTS, COURSES, SCORES
from tallymark.plans.changes.curves import curve_scores
from tallymark.plans.changes.scores import migrate_scores_to_strict
from tallymark.plans.quality.stored import audit_stored_tables
from tallymark.plans.runs import load
from tallymark.streaming.activity import stream_daily_entries
from tests.support import assert_same_rows, collect_by_key, make_df, sample_dir, values

# Raw inputs, many deliberately malformed, mapped to the expected (parsed value, error code).
PARSING_CASES = {
    SCORES.field("score"): {
        "2.675": (2.68, None),
        "-0.004": (0, None),
        "-0.005": (-0.01, None),
        "0" * 80 + "1.00" + "4" + "9" * 80: (1, None),
        "99999.994": (99999.99, None),
        "99999.995": (None, "overflow"),
        "9" * 2000: (None, "overflow"),
        **dict.fromkeys(
            ["", " 1", "1\n", "+1", "1.", ".5", "1e2", "٣"], (None, "not_a_number")
        ),
    },
    ASSIGNMENTS.field("max_points"): {"": (100, None), None: (None, None)},
    COURSES.field("course_year"): {
        "-2147483648": (-2147483648, None),
        "2147483648": (None, "overflow"),
        "2024.0": (None, "not_a_number"),
    },
    ASSIGNMENTS.field("due_date"): {
        "2024-02-29": (date(2024, 2, 29), None),
        "": (None, None),
        "0000-01-01": (None, "bad_date"),
        **dict.fromkeys(["2025-02-29", "2024-2-9", "2024-02-09T"], (None, "bad_date")),
    },
    COURSES.field("department"): {
        "𝒜" * 10: ("𝒜" * 10, None),
        " " * 11: (" " * 11, "too_long"),
    },
}


@pytest.mark.parametrize("field", PARSING_CASES, ids=lambda field: field.name)
def test_parses_raw_text_strictly(spark, field):
    rows = [(text, text) for text in PARSING_CASES[field]]
    raw_df = spark.createDataFrame(rows, f"text string, {field.name} string")
    parsed_df = raw_df.withColumns(
        {"value": parse_field(field), "problem": type_problem(field)}
    )
    assert collect_by_key(parsed_df, "text", "value", "problem") == PARSING_CASES[field]


def _create_import_lines(spark, *rows: tuple):
    """Create import lines, numbered from 1, from (table name, *values in column order) tuples."""
    lines = [
        {
            "line_id": line_id,
            "target_table": name,
            **dict(zip(STRICT.table(name).columns, row)),
        }
        for line_id, (name, *row) in enumerate(rows, start=1)
    ]
    return make_df(spark, "import_rows", lines)


def test_load_validation_depends_on_profile(spark, tmp_path):
    expected = {
        ("scores", 1, 1, 1, 1, "60"): ("score_over_max", "loaded"),
        ("students", 1, "Kim", "Oak", "kim@example.org"): ("loaded", "loaded"),
        ("students", 2, "Kim", "Elm", "KÍM@example.org"): (
            "duplicate_key",
            "duplicate_key",
        ),
        ("students", 2, "Kim", "Fir", "fir@example.org"): (
            "duplicate_key",
            "duplicate_key",
        ),
        ("courses", 1, "GEO", "1", "Rivers", "Autumn", "2025"): ("loaded", "loaded"),
        ("courses", 2, "GEO", "2", "Lakes", "Autumn", "2025"): ("loaded", "loaded"),
        ("enrollments", 1, 1, 1): ("loaded", "loaded"),
        ("enrollments", 2, 2, 1): ("orphan", "orphan"),
        ("categories", 1, 1, "All", "99.995"): ("loaded", "loaded"),
        ("categories", 2, 2, "Most", "99.99"): ("weights_not_100", "loaded"),
        ("assignments", 1, 1, 1, "Map", "50", ""): ("loaded", "loaded"),
        ("assignments", 2, 1, 1, "Atlas", "150", None): ("loaded", "out_of_range"),
        ("assignments", 3, 2, 2, "Depths", "", "2025-01-31"): ("orphan", "loaded"),
        ("scores", 2, 3, 1, None, "5"): ("null_value", "loaded"),
    }
    for profile_index, profile in enumerate((STRICT, FLAT)):
        store = Store(spark, str(tmp_path / profile.name))
        outcomes_df = load.recreate_and_load(
            store, _create_import_lines(spark, *expected), profile
        )
        actual = values(outcomes_df.orderBy("line_id"), "outcome")
        assert actual == [outcomes[profile_index] for outcomes in expected.values()]
        for table in profile.tables:
            assert store.read(table.name).schema == table.schema

    uncategorized_df = Store(spark, str(tmp_path / "strict")).read(
        "courses_without_categories"
    )
    assert values(uncategorized_df, "course_id") == [2]
    migrated_df = migrate_scores_to_strict(spark, str(tmp_path / "flat"))
    assert collect_by_key(migrated_df, "score_id", "outcome") == {
        1: "score_over_max",
        2: "not_enrolled",
    }


def test_creates_loads_and_rebuilds_tables(spark, store_dir):
    data_dir = sample_dir("sf0.001")
    created_columns = values(
        load.rebuild_and_load(spark, data_dir, store_dir, only="create")
    )
    assert (
        len(created_columns) == 28
        and ("scores", "score", "decimal(7,2)") in created_columns
    )
    outcomes_df = load.rebuild_and_load(spark, data_dir, store_dir, only="load")
    with pytest.raises(ValueError, match="needs empty tables"):
        load.rebuild_and_load(spark, data_dir, store_dir, only="load")

    store = Store(spark, store_dir)
    loaded_counts = Counter(
        values(outcomes_df.filter("outcome = 'loaded'"), "target_table")
    )
    assert loaded_counts == {
        table.name: store.read(table.name).count() for table in STRICT.tables
    }
    rejected = collect_by_key(
        outcomes_df.filter("outcome <> 'loaded'"), "line_id", "outcome"
    )
    assert collect_by_key(store.read("load_quarantine"), "line_id", "rule") == rejected
    assert (
        audit_stored_tables(spark, store_dir)
        .filter("rule <> 'no_categories'")
        .isEmpty()
    )

    load.rebuild_and_load(spark, data_dir, store_dir)
    for table in STRICT.tables:
        assert_same_rows(
            read_book(spark, store_dir).table(table.name), store.read(table.name)
        )


def test_audit_counts_violations_per_rule(spark, school_dir, store_dir):
    violations_df = audit_stored_tables(spark, school_dir, store_dir)
    counts = collect_by_key(
        Store(spark, store_dir).read("violation_counts"), "rule", "violations"
    )
    assert counts == Counter(values(violations_df, "rule"))
    assert len(counts) == 7
