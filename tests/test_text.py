"""Tests for parsing monetary amounts, dates and running times from free text. The sample strings are synthetic."""

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import parse_json

from reelwright.functions.money import MONEY_PATTERNS
from reelwright.operators import text
from reelwright.queries.scrapes import money_parse_trace
from tests.support import run_sql_definition, make_df, to_tuples

AMOUNT_CASES = [
    ("$21.5 million", 21_500_000),
    ("$1.5 billion", 1_500_000_000),
    ("$3 millon", 3_000_000),
    ("$ 3 MILLION", 3_000_000),
    ("US$3 million", 3_000_000),
    (["$3 million", "(US)"], 3_000_000),
    ("$1,234,567", 1_234_567),
    ("$5–7 million", 7_000_000),
    ("$5-$7 million", 7_000_000),
    ("$9 million (re-release)", 9_000_000),
    ("$9 million (1999–2000)", None),
    ("$9 million\n(1999–2000)", 9_000_000),
    ("$12[3] million", None),
    ("$1.234", 1.234),
    ("$1.234.567", None),
    ("$1,234,567 million", 1_234),
    ("$1,234 million", None),
    ("$500", None),
    ("$5 to 7 million", None),
    ("$٣ million", None),
    ("£3 million", None),
    ("x" * 200_000 + " $4 million", 4_000_000),
    ("$ " * 100_000 + "$" + "1" * 100_000 + "\nUS$4–5 million", 5_000_000),
    ("$1-2\n$3–4 million-ish, $5", 4_000_000),
    (4_000_000, None),
    (None, None),
]
DATE_CASES = [
    ("July 11, 1990", (date(1990, 7, 11), 1)),
    ("July 11, 1990", (date(1990, 7, 11), 1)),
    (["July 11, 1990", "(", "1990-07-12", ")"], (date(1990, 7, 11), 1)),
    ("1990-07-11", (date(1990, 7, 11), 2)),
    ("1990,07/11", (date(1990, 7, 11), 2)),
    ("July 1990", (date(1990, 7, 1), 3)),
    ("11 March 1990", (date(1990, 3, 1), 3)),
    ("1990", (date(1990, 1, 1), 4)),
    ("July 4, 1990", (date(1990, 1, 1), 4)),
    ("1990-07-04", (date(1990, 1, 1), 4)),
    ("july 11, 1990", (date(1990, 1, 1), 4)),
    ("1989 (festival) July 11, 1990", (date(1989, 1, 1), 4)),
    ("February 30, 1990", (None, 1)),
    ("1677", (date(1677, 1, 1), 4)),
    ("2263", (None, 4)),
    ("TBA", (None, None)),
    (1990, (None, None)),
    (None, (None, None)),
]
RUNNING_TIME_CASES = [
    ("102 minutes", 102),
    ("102 min", 102),
    ("1 hour 42 minutes", 102),
    ("1h 42m", 102),
    (["102 minutes", "120 minutes"], 102),
    ("2 hours", 120),
    ("90–95 minutes", 95),
    ("1 hour, 42 minutes", 60),
    ("1.5 hours", 300),
    ("102 Minutes", 0),
    ("unknown", 0),
    ("1" * 200_000 + ", 7 min", 7),
    ([], 0),
    (102, 0),
    (None, None),
]

few_large_examples = settings(max_examples=4, deadline=None, database=None)


def make_json_cells_df(spark, values):
    """Return the values as a VARIANT column whose name needs quoting."""
    json_df = make_df(spark, "text string", [(json.dumps(value),) for value in values])
    return json_df.select(parse_json("text").alias("Prod. value"))


def column(df):
    return [row[0] for row in df.collect()]


def test_amounts(spark):
    inputs, expected = zip(*AMOUNT_CASES, strict=True)
    assert column(
        text.normalize_money(make_json_cells_df(spark, inputs), "Prod. value")
    ) == list(expected)


def test_citations_are_stripped_when_enabled(spark):
    amounts_df = text.normalize_money(
        make_json_cells_df(spark, ["$12[3] million"]), "Prod. value", citations=True
    )
    assert column(amounts_df) == [12_000_000]


def test_dates(spark):
    inputs, expected = zip(*DATE_CASES, strict=True)
    dates_df = text.normalize_dates(
        make_json_cells_df(spark, inputs), "Prod. value", "day", form_into="form"
    )
    assert [tuple(row) for row in dates_df.select("day", "form").collect()] == list(
        expected
    )


def test_running_times(spark):
    inputs, expected = zip(*RUNNING_TIME_CASES, strict=True)
    assert column(
        text.normalize_duration(make_json_cells_df(spark, inputs), "Prod. value")
    ) == list(expected)


def test_output_column_name_may_differ_from_input_only_by_case(spark):
    budgets_df = make_df(
        spark, "Budget string", [("$2 million",), ('["$1 million"',), (None,)]
    )
    amounts_df = text.normalize_money(budgets_df, "Budget", into="budget")
    assert (amounts_df.columns, column(amounts_df)) == (["budget"], [2e6, 1e6, None])


def test_individual_text_operators(spark):
    flat_df = text.flatten_text(
        make_json_cells_df(spark, [["$1-2[7] ", "million"], 5, None]),
        ["Prod. value"],
        "",
    )
    assert column(flat_df) == ["$1-2[7] million", "5", None]
    cleaned_df = text.strip_citations(
        text.collapse_ranges(flat_df, "Prod. value"), "Prod. value"
    )
    assert column(cleaned_df) == ["$2million", "5", None]
    flags_df = text.flag_patterns(cleaned_df, "Prod. value", MONEY_PATTERNS)
    assert column(flags_df.select("word")) == [True, False, None]
    assert column(
        text.extract_forms(cleaned_df, "Prod. value", ["MIL", "M"], True)
    ) == ["mil", None, None]
    ids_df = text.extract_id(flat_df, "Prod. value", r"\d-\d", "id")
    assert column(ids_df.select("id")) == ["1-2", None, None]


@few_large_examples
@given(st.lists(st.integers(1_000, 10**12), min_size=20))
def test_amounts_with_thousands_separators_round_trip(spark, amounts):
    input_df = make_json_cells_df(
        spark, [f"about ${amount:,} (est.)" for amount in amounts]
    )
    assert column(text.normalize_money(input_df, "Prod. value")) == amounts


@few_large_examples
@given(st.lists(st.dates(date(1677, 1, 1), date(2262, 12, 31)), min_size=20))
def test_formatted_dates_round_trip(spark, dates):
    days = [day.replace(day=max(day.day, 10)) for day in dates]
    input_df = make_json_cells_df(
        spark,
        [f"{day:%B %d, %Y}" for day in days] + [f"{day:%Y/%m/%d}" for day in days],
    )
    assert column(text.normalize_dates(input_df, "Prod. value")) == days * 2


@few_large_examples
@given(st.lists(st.integers(0, 6_000), min_size=20))
def test_formatted_durations_round_trip(spark, durations):
    input_df = make_json_cells_df(
        spark, [f"{minutes // 60} hr {minutes % 60} min" for minutes in durations]
    )
    assert column(text.normalize_duration(input_df, "Prod. value")) == durations


def test_parse_trace_matches_normalized_amount(spark, data_dir):
    amounts = {
        pos: amount
        for pos, amount, _ in to_tuples(run_sql_definition(data_dir, "normalize_money"))
    }
    trace = money_parse_trace(spark, data_dir).collect()
    assert {row.pos for row in trace} >= {
        pos for pos, amount in amounts.items() if amount
    }
    for row in trace:
        assert row.box_office == pytest.approx(amounts[row.pos])
        assert row.box_office is None or row.amount_text.startswith("$")
