"""Tests that the streaming progress log records each micro-batch exactly once across crashes and restarts."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from reelwright.queries.streams import stream_progress_log
from reelwright.streaming.progress import ProgressLog, progress_table
from reelwright.streaming.ratings import DELIVERED_RATINGS, append_with_progress
from reelwright.streaming.runner import Schedule, replay
from tests.support import rows, run_sql, to_tuples

OFFSETS = [None, *(f'{{"logOffset":{n}}}' for n in range(3))]


def test_progress_log_covers_all_deliveries_across_restart(spark, data_dir):
    actual = rows(stream_progress_log(spark, data_dir))
    deliveries = to_tuples(
        run_sql(
            data_dir,
            "SELECT delivered_on, count(*) FROM ratings GROUP BY ALL ORDER BY ALL",
        )
    )
    assert [row[:2] for row in actual] == deliveries
    rows_per_batch = sum(
        (Counter({batch_no: row_count}) for _, row_count, batch_no, *_ in actual),
        Counter(),
    )
    assert len(rows_per_batch) >= 3
    expected = [
        (n, 2 if n else 1, n - 1 if n else None, n, rows_per_batch[n])
        for n in range(len(rows_per_batch))
    ]
    assert sorted({row[2:] for row in actual}) == expected


@pytest.mark.parametrize(
    ("step", "after", "second_entry"),
    [
        ("entered", False, (2, True)),
        ("entered", True, (1, True)),
        ("reported", False, (1, False)),
    ],
)
def test_crash_while_logging_second_batch_causes_no_loss_or_duplicates(
    spark, warehouse, tmp_path, monkeypatch, step, after, second_entry
):
    stream = replay(spark.range(30, numPartitions=1))
    schedule = Schedule(str(tmp_path / "progress"))
    original_store = ProgressLog._store
    reported_at_crash = []

    def store_and_crash(log, current_step, stream_id, batch_no, **fields):
        should_crash = (current_step, batch_no) == (step, 1)
        if after or not should_crash:
            original_store(log, current_step, stream_id, batch_no, **fields)
        if should_crash:
            reported_at_crash.append(
                rows(
                    progress_table(warehouse)
                    .read()
                    .filter("is_reported")
                    .select("batch_no")
                )
            )
            raise InterruptedError("crashed")

    with monkeypatch.context() as patch, pytest.raises(
        (StreamingQueryException, InterruptedError), match="crashed"
    ):
        patch.setattr(ProgressLog, "_store", store_and_crash)
        append_with_progress(stream, warehouse, schedule)
    append_with_progress(stream, warehouse, schedule)

    log_df = progress_table(warehouse).read()
    actual = rows(
        log_df.select(
            "batch_no",
            "run_no",
            "is_reported",
            "start_offset",
            "end_offset",
            "batch_rows",
        )
    )
    assert actual == [
        (n, *entry, *OFFSETS[n : n + 2], 10)
        for n, entry in enumerate([(1, True), second_entry, (2, True)])
    ]
    has_timings = "(seconds > 0 AND processed_rows_per_second > 0 AND started_at IS NOT NULL) IS TRUE"
    assert log_df.filter(f"is_reported <> ({has_timings})").isEmpty()
    assert reported_at_crash[0] == [(0,)]
    assert rows(warehouse.table(DELIVERED_RATINGS).read()) == rows(spark.range(30))
