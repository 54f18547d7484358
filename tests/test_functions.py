from datetime import UTC, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from headrace.functions import documents, urls
from headrace.functions.columns import row_digest_sql, row_hash_sql, sql_text
from headrace.functions.cron import with_next_fire_time
from headrace.functions.globs import get_base_directory, matches_glob
from headrace.functions.times import parse_timestamp_sql, format_iso_timestamp_sql
from tests import brute_force
from tests.awkward.dice import INVALID_TIMESTAMP_STRINGS, TIMESTAMP_STRINGS
from tests.comparison import assert_rows_equal, collect_tuples

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
VALUES = [
    "7",
    "7.0",
    "2.5",
    "9223372036854775808",
    "true",
    '"7"',
    '"true"',
    '"2024-01-01T00:00:00Z"',
    "null",
    "[7]",
]


@pytest.fixture
def evaluate(frame):
    """Return a function mapping each input string to the result of an expression over `text` (raw) and `doc` (parsed JSON)."""

    def evaluate_expr(texts, expr):
        df = documents.with_parsed_json(
            frame("text string", [(text,) for text in texts]), "text", "doc"
        )
        return dict(
            collect_tuples(
                df.select("text", F.expr(expr) if isinstance(expr, str) else expr)
            )
        )

    return evaluate_expr


@pytest.mark.parametrize(
    ("value_type", "fitting"),
    [
        ("bigint", {"7": 7}),
        ("double", {"7": 7.0, "7.0": 7.0, "2.5": 2.5, "9223372036854775808": 2.0**63}),
        ("boolean", {"true": True}),
        (
            "text",
            {
                '"7"': "7",
                '"true"': "true",
                '"2024-01-01T00:00:00Z"': "2024-01-01T00:00:00Z",
            },
        ),
        ("timestamp", {'"2024-01-01T00:00:00Z"': NEW_YEAR}),
    ],
)
def test_json_values_are_never_coerced(evaluate, value_type, fitting):
    assert (
        evaluate(VALUES, documents.typed_field_sql("doc", "$", value_type))
        == dict.fromkeys(VALUES) | fitting
    )


def test_string_type_serializes_other_scalars_as_json(evaluate):
    expected = {
        "2": "2",
        "2.0": "2.0",
        "true": "true",
        '"a\\u00e9"': "aé",
        "[2]": None,
        "{}": None,
        "null": None,
    }
    assert (
        evaluate(expected, documents.typed_field_sql("doc", "$", "string")) == expected
    )


def test_valid_record_is_single_well_formed_json_object(evaluate):
    # The malformed inputs are synthetic.
    expected = {
        ' {"a": 1}\n': None,
        '{"a": 1, "a": 2}': None,
        None: "empty",
        " \t\r\n": "empty",
        "[{}]": "not_object",
        "null": "not_object",
        '{"a": 1': "malformed",
        '{"a": 1} x': "malformed",
        "{},{}": "malformed",
        "{}]": "malformed",
        "{'a': 1}": "malformed",
        '{"a": NaN}': "malformed",
    }
    assert evaluate(expected, documents.fault_sql("text", "doc")) == expected


def test_json_keys_are_matched_literally(evaluate):
    expected = {
        '{"a.b": {"it\'s": 1}}': 1,
        '{"a": {"b": {"it\'s": 1}}}': None,
        '{"A.B": {"it\'s": 1}}': None,
    }
    assert (
        evaluate(expected, documents.typed_field_sql("doc", ("a.b", "it's"), "bigint"))
        == expected
    )


def test_has_path_is_true_for_null_field(evaluate):
    expected = {'{"a": null}': True, "{}": False, "3": False}
    assert evaluate(expected, documents.has_path_sql("doc", "a")) == expected


def test_truncate_to_long_rounds_toward_zero(evaluate):
    expected = {
        "37.9": 37,
        "-0.9": 0,
        "1e3": 1000,
        "9007199254740993": 9007199254740993,
    }
    expected |= dict.fromkeys(['"12"', "null", "1e30", "012", "true", None])
    assert evaluate(expected, documents.truncate_to_long(col("text"))) == expected


def test_timestamp_parsing_requires_seconds_and_timezone(evaluate):
    expected = {
        text: brute_force.readable_time(text) for text in TIMESTAMP_STRINGS
    } | dict.fromkeys(INVALID_TIMESTAMP_STRINGS)
    assert evaluate(expected, parse_timestamp_sql("text")) == expected
    assert (
        evaluate(
            expected,
            parse_timestamp_sql(format_iso_timestamp_sql(parse_timestamp_sql("text"))),
        )
        == expected
    )


def test_string_round_trips_as_sql_literal(spark):
    text = "it's \\n ${spark.app.name} `x` \n {y}"
    assert spark.sql(f"SELECT {sql_text(text)}").first()[0] == text


@pytest.mark.parametrize("identity", [row_digest_sql, row_hash_sql])
def test_row_hashes_distinguish_near_duplicates(frame, identity):
    later_timestamp = NEW_YEAR.replace(microsecond=1)
    near_duplicates = [
        ("a", None, None),
        (None, "a", None),
        ("a", "", None),
        ("a", "null", NEW_YEAR),
        ("a", "null", later_timestamp),
    ]
    df = frame("x string, y string, at timestamp", near_duplicates * 2)
    assert df.selectExpr(identity(df.columns)).distinct().count() == len(
        near_duplicates
    )


@pytest.mark.parametrize(
    ("glob", "matching"),
    [
        ("*.csv", {"a.csv", ".csv"}),
        ("**/*.csv", {"a.csv", ".csv", "x/_a.csv", "x/y/a\n.csv"}),
        ("x/*/*", {"x/y/a\n.csv"}),
        ("x/**/_*", {"x/_a.csv"}),
        ("[a]+?", {"[a]+?"}),
    ],
)
def test_globs_match_full_paths(evaluate, glob, matching):
    paths = [
        "a.csv",
        ".csv",
        "a.CSV",
        "a_csv",
        "a.csv\n",
        "x/_a.csv",
        "x/y/a\n.csv",
        "[a]+?",
    ]
    assert {
        path
        for path, is_match in evaluate(paths, matches_glob(col("text"), glob)).items()
        if is_match
    } == matching


def test_base_directory_is_deepest_common_parent():
    assert get_base_directory("a/b/*.csv", "a/bc/**/*") == "a"
    assert get_base_directory("**/*") == ""


def test_extract_next_link_matches_only_rel_next(evaluate):
    expected = {
        '<p?t=a,b>; rel="prev", <n?t=c,d>; rel="next"': "n?t=c,d",
        '<n>; title="x"; rel=next, <p>; rel="prev"': "n",
        '<n>; rel="last next"': "n",
        '<p>; rel="nextish"': None,
        None: None,
    }
    assert evaluate(expected, urls.extract_next_link(col("text"))) == expected


def test_next_fire_time_matches_brute_force(frame):
    time_fields = ["* *", "0 0", "10-50/20 8-18", "59 23", "*/7,3 */5"]
    date_fields = [
        "* * *",
        "29 2 *",
        "30 2 *",
        "31 * *",
        "1,15 * 3",
        "*/2 1,7 1",
        "* 12 0",
        "30 2 1-5",
    ]
    malformed = [
        "60 * * * *",
        "* * 0 * *",
        "* * * * 7",
        "5/2 * * * *",
        "*/0 * * * *",
        "9-3 * * * *",
        "* * * *",
        "",
    ]
    schedules = [*map(" ".join, product(time_fields, date_fields)), *malformed]
    start_times = [
        *TIMESTAMP_STRINGS,
        "2024-02-29T23:59:00Z",
        "2096-03-01T00:00:00Z",
        "1969-12-31T23:58:30Z",
    ]
    cases = list(product(schedules, map(brute_force.readable_time, start_times)))
    fire_times_df = with_next_fire_time(
        frame("schedule string, since timestamp", cases), "schedule", "since", "tick"
    )
    assert_rows_equal(
        fire_times_df, [(*case, brute_force.next_tick(*case)) for case in cases]
    )
