"""Tests for batched loads: batch boundaries, per-batch progress reporting and resuming after a failure."""

import time
from contextlib import contextmanager
from pathlib import Path
from threading import Barrier

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwright.sinks.batches import StagedLoad, plan_batches
from reelwright.sinks.warehouse import (
    PROGRESS_TABLE,
    FolderWarehouse,
    append_in_batches,
    load_metrics,
    load_progress,
)
from tests.support import rows, shuffled_rows

BATCH_OPTIONS = {"batch_rows": 10, "source": "file"}
EXPECTED_BATCHES = [
    (1, "April", 10, 0, 10),
    (2, "April", 10, 10, 20),
    (3, "April", 5, 20, 25),
    (4, "May", 10, 25, 35),
]


@pytest.fixture(params=["warehouse", "database"])
def target(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def log(spark):
    return spark.range(35, numPartitions=4).selectExpr(
        "id % 20 AS mark", "if(id % 7 < 5, 'April', 'May') AS file"
    )


def progress(target):
    return rows(
        load_progress(target).select(
            "batch_no", "source", "rows_loaded", "from_row", "to_row"
        )
    )


@contextmanager
def before_each_batch(action):
    original_rows_of = StagedLoad.rows_of

    def patched_rows_of(staged_load, batch):
        action(batch.batch_no)
        return original_rows_of(staged_load, batch)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StagedLoad, "rows_of", patched_rows_of)
        yield


def fail_from_third_batch(batch_no):
    if batch_no >= 3:
        raise InterruptedError


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.sampled_from("abc"), st.integers(1, 12))), st.integers(1, 9)
)
def test_batches_cover_each_row_once_and_are_full_except_last_per_source(
    file_sizes, batch_rows
):
    files = [
        (source, f"file {n}", size)
        for n, (source, size) in enumerate(sorted(file_sizes))
    ]
    all_rows = [
        (source, name, index) for source, name, size in files for index in range(size)
    ]
    batches = list(plan_batches(files, batch_rows))
    for batch in batches:
        file_rows = [
            row
            for row in all_rows
            if row[1] in batch.files
            and (row[1] != batch.files[-1] or row[2] < batch.stop)
        ]
        assert file_rows[batch.skipped :] == all_rows[batch.from_row : batch.to_row]
    totals = {
        source: sum(size for file_source, size in file_sizes if file_source == source)
        for source in "abc"
    }
    expected = [
        (s, min(batch_rows, total - offset))
        for s, total in totals.items()
        for offset in range(0, total, batch_rows)
    ]
    assert [(b.batch_no, (b.source, b.size)) for b in batches] == list(
        enumerate(expected, start=1)
    )


def test_interrupted_load_reports_completed_batches_and_resumes(target, log):
    with before_each_batch(fail_from_third_batch), pytest.raises(InterruptedError):
        append_in_batches(log, target, "marks", "spring", **BATCH_OPTIONS)
    assert (
        progress(target) == EXPECTED_BATCHES[:2]
        and target.table("marks").read().count() == 20
    )
    assert (
        append_in_batches(
            log.repartition(3), target, "marks", "spring", **BATCH_OPTIONS
        ).rows_loaded
        == 15
    )
    assert (
        append_in_batches(log, target, "marks", "spring", **BATCH_OPTIONS).rows_loaded
        == 0
    )
    assert progress(target) == EXPECTED_BATCHES
    assert load_progress(target).select("seconds").distinct().count() == 4
    assert rows(target.table("marks").read()) == rows(log.drop("file"))
    assert rows(load_metrics(target).select("label", "rows_loaded")) == [("spring", 35)]


def test_batches_run_concurrently_and_report_progress_independently(warehouse, log):
    start_barrier = Barrier(4, timeout=60)
    interim_progress = []

    def delay_first_batch(batch_no):
        start_barrier.wait()
        if batch_no == 1:
            for _ in range(600):
                if len(warehouse.table(PROGRESS_TABLE).live_folders()) == 3:
                    break
                time.sleep(0.1)
            interim_progress.extend(progress(warehouse))

    with before_each_batch(delay_first_batch):
        append_in_batches(log, warehouse, "marks", at_once=4, **BATCH_OPTIONS)
    assert interim_progress == EXPECTED_BATCHES[1:]
    assert load_progress(warehouse).orderBy("seconds").tail(1)[0].batch_no == 1
    assert not list(Path(warehouse.staging_folder).iterdir())


def test_resume_fails_when_staged_data_is_missing(
    warehouse, log, tmp_path, monkeypatch
):
    with before_each_batch(fail_from_third_batch), pytest.raises(InterruptedError):
        append_in_batches(log, warehouse, "marks", "spring", **BATCH_OPTIONS)
    monkeypatch.setattr(FolderWarehouse, "staging_folder", str(tmp_path / "elsewhere"))
    for _ in range(2):
        with pytest.raises(RuntimeError, match="holds a part of 'spring'"):
            append_in_batches(log, warehouse, "marks", "spring", **BATCH_OPTIONS)
    assert warehouse.table("marks").read().count() == 20


def test_load_accepts_arbitrary_source_names_without_shuffling_data(spark, warehouse):
    source_expr = "array(NULL, '', '[a/b]*%2F', '[a/b]*%2F')[int(id % 4)] AS file"
    df = spark.range(100_000, numPartitions=3).selectExpr("id AS source", source_expr)

    def load_and_read():
        append_in_batches(df, warehouse, "marks", batch_rows=30_000, source="file")
        return warehouse.table("marks").read()

    assert shuffled_rows(spark, load_and_read) < 50
    expected_sizes = [
        (None, 25_000),
        ("", 25_000),
        ("[a/b]*%2F", 30_000),
        ("[a/b]*%2F", 20_000),
    ]
    assert [batch[1:3] for batch in progress(warehouse)] == expected_sizes
    assert warehouse.table("marks").read().distinct().count() == 100_000
