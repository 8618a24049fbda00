"""Tests for selecting, filling, filtering and casting columns."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, parse_json

from reelwright.operators import casting, columns, filters
from tests.support import make_df, rows


def ids(df):
    return sorted(row.id for row in df.collect())


def make_text_df(spark, *values):
    return make_df(spark, "id bigint, text string", list(enumerate(values)))


def values(df):
    return [row[1] for row in rows(df)]


def test_column_names_are_case_sensitive(spark):
    df = spark.sql("SELECT 1 AS Budget, 2 AS budget, 3 AS `rating_0.5`")
    assert rows(columns.select_columns(df, ["rating_0.5", "budget"])) == [(3, 2)]
    assert columns.drop_columns(df, ["Budget"]).first().asDict() == {
        "budget": 2,
        "rating_0.5": 3,
    }
    swapped_df = columns.rename_columns(df, {"Budget": "budget", "budget": "Budget"})
    assert swapped_df.first().asDict() == {"budget": 1, "Budget": 2, "rating_0.5": 3}
    with pytest.raises(KeyError, match="BUDGET"):
        columns.drop_columns(df, ["BUDGET"])


def test_column_at_null_ratio_threshold_is_dropped(spark):
    df = spark.range(30).selectExpr(
        "if(id < 3, 1, NULL) AS `3.0`", "if(id < 4, 1, NULL) AS `4.0`"
    )
    assert columns.drop_sparse_columns(df).columns == ["4.0"]
    assert columns.drop_sparse_columns(df, max_null_ratio=1).columns == ["3.0", "4.0"]
    assert columns.drop_sparse_columns(df.limit(0)).columns == []


def test_discover_columns_returns_all_distinct_values(spark):
    assert columns.discover_columns(spark.range(3_000).union(spark.range(3))) == list(
        range(3_000)
    )


def test_only_zeros_are_filled_from_fallback_column(spark):
    data = [(0, 0, 95.5), (1, 90, 95.5), (2, None, 95.5), (3, 0, None)]
    df = make_df(spark, "id bigint, ours bigint, theirs double", data)
    assert rows(columns.fill_zero_from(df, "ours", "theirs")) == list(
        enumerate([95.5, 90, None, None])
    )
    assert rows(columns.fill_nulls(df, 7, ["ours"]))[2:] == [(2, 7, 95.5), (3, 0, None)]


def test_single_column_filters(spark):
    df = make_text_df(spark, "False", "True", " ", "", None)
    assert ids(filters.filter_not_null(df, "text")) == [0, 1, 2, 3]
    assert ids(filters.filter_missing(df, "text")) == [4]
    assert ids(filters.filter_missing(df, "text", blank=True)) == [3, 4]
    assert ids(filters.filter_outside_domain(df, "text", ["True", "False"])) == [
        2,
        3,
        4,
    ]
    assert ids(filters.filter_unmatched(df, "text", ["^TRUE", r"\s"])) == [0, 3]
    assert rows(filters.keep_equal_and_drop(df, "text", "False")) == [(0,)]


def test_filter_non_string_checks_variant_type_not_content(spark):
    variant_df = make_text_df(
        spark, '"[1]"', '["a"]', "5", "null", "{}", None
    ).withColumn("text", parse_json("text"))
    assert ids(filters.filter_non_string(variant_df, "text").select("id")) == [1, 2, 4]


def test_two_column_filters(spark):
    df = make_df(
        spark,
        "id bigint, a bigint, b bigint",
        [(0, 1, 1), (1, 2, 0), (2, 2, None), (3, None, None)],
    )
    assert ids(filters.filter_disagreement(df, "a", "b")) == [1, 2, 3]
    assert ids(filters.filter_bounds(df, above={"a": 1}, below={"b": 1})) == [1]
    assert ids(filters.drop_where(df, col("a") > col("b"))) == [0, 2, 3]


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            "bigint",
            {" +007 ": 7, str(-(2**63)): -(2**63)},
            ["1.0", "1e3", "\t1", "1\n", str(2**63)],
        ),
        (
            "double",
            {"1": 1.0, " -2.5E-1": -0.25},
            ["NaN", "inf", "1d", ".5", "5.", "0x10"],
        ),
        (
            "date",
            {"2000-02-29 ": date(2000, 2, 29)},
            ["2001-02-29", "1995", "2001-1-1", "0000-01-01"],
        ),
    ],
)
def test_casts_accept_only_supported_formats(spark, kind, good, bad):
    converted_df = casting.cast_lenient(
        make_text_df(spark, *good, *bad, "", None), {"text": kind}
    )
    assert values(converted_df) == [*good.values()] + [None] * (len(bad) + 2)


def test_lenient_cast_uses_default_for_invalid_values(spark):
    assert values(
        casting.cast_lenient(
            make_text_df(spark, "1", "x"), {"text": "bigint"}, default=0
        )
    ) == [1, 0]


def test_strict_cast_error_reports_invalid_value(spark):
    assert values(
        casting.cast_strict(make_text_df(spark, "1", " ", None), {"text": "bigint"})
    ) == [1, None, None]
    with pytest.raises(PySparkException, match="text holds no date: 2001-02-29"):
        casting.cast_date(
            make_text_df(spark, "2001-02-28", "2001-02-29"), "text"
        ).collect()
    with pytest.raises(PySparkException, match="text holds no bigint"):
        casting.cast_strict(
            make_text_df(spark, None), {"text": "bigint"}, required=["text"]
        ).collect()


def test_flags_are_never_null(spark):
    assert values(
        casting.to_flag(make_text_df(spark, "True", "true", None), "text")
    ) == [True, False, False]


def test_epoch_seconds_convert_to_naive_utc_timestamps(spark):
    epochs_df = make_df(
        spark,
        "id bigint, at bigint",
        list(enumerate([-1, 1_615_689_000, 10**12, None])),
    )
    expected = [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2021, 3, 14, 2, 30),
        None,
        None,
    ]
    assert values(casting.epoch_to_timestamp(epochs_df, "at")) == expected
