"""Helpers for building small data folders and for comparing results with their SQL definitions."""

import json
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from reelwright.plans.infoboxes import parse_page_records
from reelwright.queries.definitions import sql_definition
from reelwright.sources.schemas import CATALOG_COLUMNS, TABLES

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def shared_data_dir(scale: str) -> str:
    """The folder of one of the generated data sets, such as ``sf0.01``. Skips the test without one."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the generated data sets")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def page(number: int | str, **changes: object) -> dict:
    """Build a film page record whose link uses ``number`` as the IMDb id."""
    digits = f"{number:07d}" if isinstance(number, int) else number
    return {
        "url": f"https://pages.example/{number}",
        "title": f"Film {number}",
        "imdb_link": f"https://titles.example/title/tt{digits}/",
        "Directed by": "Ana Example",
        **changes,
    }


def catalog_row(number: int, **changes: object) -> dict:
    """Build a valid raw catalog row with ``number`` as both its id and its IMDb id."""
    return {
        **dict.fromkeys(CATALOG_COLUMNS),
        "adult": "False",
        "budget": "1000",
        "id": str(number),
        "imdb_id": f"tt{number:07d}",
        "popularity": "1.5",
        "release_date": "2000-01-01",
        "revenue": "3000",
        "runtime": "90.0",
        "title": f"Film {number}",
        "video": "False",
        **changes,
    }


def make_raw_df(
    spark: SparkSession, table_name: str, data: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of the given raw table."""
    return make_df(spark, TABLES[table_name], data)


def records(spark: SparkSession, *pages: object) -> DataFrame:
    """Serialize the pages as JSON and parse them into a DataFrame of page records, numbered in order."""
    return parse_page_records(
        make_raw_df(spark, "infoboxes", enumerate(map(json.dumps, pages)))
    )


def make_df(
    spark: SparkSession, ddl: str, data: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from rows of primitive types. Uses Arrow to avoid starting Python workers."""
    return spark.createDataFrame(_arrow_table(ddl, data), ddl)


def _arrow_table(ddl: str, data: Iterable[Mapping | tuple]) -> pa.Table:
    columns = (column.rsplit(" ", 1) for column in ddl.split(", "))
    schema = pa.schema(
        [(name.strip("`"), _ARROW_TYPES[dtype]) for name, dtype in columns]
    )
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in data
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df`` itself, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def capture_write_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet within the block, from any thread."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **options):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield plans


def _collect_stage_metrics(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> list:
    """Return Spark's metrics for every stage run while building and evaluating a DataFrame."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        build_df().write.format("noop").mode("append").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in filter(tracker.getStageInfo, stage_ids)
    ]


def shuffled_rows(spark: SparkSession, build_df: Callable[[], DataFrame]) -> int:
    """Return the number of rows shuffled while building and evaluating a DataFrame."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, build_df)
    )


def shuffled_bytes(spark: SparkSession, build_df: Callable[[], DataFrame]) -> int:
    """Return the number of bytes shuffled while building and evaluating a DataFrame."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, build_df)
    )


def scanned_rows(spark: SparkSession, build_df: Callable[[], DataFrame]) -> int:
    """Return the number of input rows read while building and evaluating a DataFrame."""
    return sum(
        stage.inputRecords() for stage in _collect_stage_metrics(spark, build_df)
    )


def written_bytes(spark: SparkSession, build_df: Callable[[], DataFrame]) -> int:
    """Return the number of bytes written to files while building and evaluating a DataFrame."""
    return sum(stage.outputBytes() for stage in _collect_stage_metrics(spark, build_df))


def peak_mean_rows_per_task(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> float:
    """Return the highest mean number of shuffle records read per task in any stage."""
    return max(
        stage.shuffleReadRecords() / stage.numTasks()
        for stage in _collect_stage_metrics(spark, build_df)
        if stage.numTasks()
    )


def write_data_folder(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write the given rows to a data folder. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLES.items():
        pq.write_table(
            _arrow_table(ddl, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the raw tables of a data folder."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str, query_name: str) -> pa.Table:
    """Run a query's SQL definition in DuckDB and return the result."""
    return run_sql(data_dir, sql_definition(query_name))


def _sort_key(row: tuple) -> list:
    """Build a sort key with non-float values first, so floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    float_values = [value for value in row if isinstance(value, float)]
    return (
        exact_values
        + [f"{value:.6e}" for value in float_values]
        + [f"{value:.16e}" for value in float_values]
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def to_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows of an Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, including duplicates, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    row_pairs = zip(
        *(sorted(to_tuples(table), key=_sort_key) for table in (actual, expected)),
        strict=True,
    )
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in row_pairs
        if not all(map(_values_equal, actual_row, expected_row))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; got and wanted: {mismatches[0]}"
