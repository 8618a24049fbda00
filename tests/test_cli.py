"""End-to-end CLI tests, from raw files to warehouse tables."""

import csv
import json
import os
import subprocess
import sys
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from reelwright import cli
from reelwright.jobs import ingest, updates
from reelwright.plans.movies import MOVIE_COLUMNS
from reelwright.sources.schemas import CATALOG_COLUMNS
from reelwright.streaming.ratings import daily_ratings_table
from tests.support import assert_same_table, catalog_row, run_sql_definition, page, rows

PAGES = [
    page(1, Budget="$2 million", Starring=["Zoë", "Bo"]),
    page(1, Budget="$9 million"),
    page(2),
]
CATALOG = [
    catalog_row(1, budget="0", overview='Two "quoted"\nlines'),
    catalog_row(2, budget="lots"),
]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


@pytest.fixture
def load_command(tmp_path, warehouse):
    (tmp_path / "pages.json").write_text(json.dumps(PAGES, indent=1))
    (tmp_path / "pages.jsonl").write_text("\n".join(map(json.dumps, PAGES)))
    (tmp_path / "marks.csv").write_text(
        "movieId,userId,rating,timestamp\n1,7,4.5,100\n2,,,\n"
    )
    with open(tmp_path / "export.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, ["homepage", *reversed(CATALOG_COLUMNS)])
        writer.writeheader()
        writer.writerows(CATALOG)

    def build_args(infobox_format="json"):
        return [
            "load",
            f"--infoboxes={tmp_path}/pages.{infobox_format}",
            f"--infobox-format={infobox_format}",
            f"--catalog={tmp_path}/export.csv",
            f"--ratings={tmp_path}/marks.csv",
            f"--target={warehouse.root}",
        ]

    return build_args


@pytest.mark.parametrize("infobox_format", ["json", "jsonl"])
def test_load_from_raw_files(load_command, warehouse, infobox_format):
    cli.main(load_command(infobox_format))
    movies_df = warehouse.table("movies").read()
    assert tuple(movies_df.columns) == MOVIE_COLUMNS
    actual = rows(movies_df.select("kaggle_id", "budget", "starring", "overview"))
    assert actual == [(1, 2e6, '["Zoë","Bo"]', 'Two "quoted"\nlines')]
    assert rows(warehouse.table("ratings").read()) == [
        (None, 2, None, None),
        (7, 1, 4.5, 100),
    ]
    assert rows(warehouse.table("catalog_quarantine").read().select("budget")) == [
        ("lots",)
    ]


def test_load_logs_progress_and_update_appends_rating_files(
    load_command, warehouse, data_folders, caplog
):
    cli.main([*load_command(), "--progress"])
    assert "ratings: rows 0 to 2 stored after" in caplog.text
    cli.main(
        [
            "update",
            "rating-files",
            f"--data={data_folders['awkward']}",
            f"--target={warehouse.root}",
        ]
    )
    assert warehouse.table("ratings").read().count() == 2 + 3


def test_strict_load_exits_with_validation_error(load_command):
    with pytest.raises(
        SystemExit, match=r"export\.csv.*budget is malformed \('lots'\)"
    ):
        cli.main([*load_command(), "--strict"])


def test_truncated_scrape_fails_without_writing_movies_table(
    load_command, warehouse, tmp_path
):
    (tmp_path / "pages.json").write_text(json.dumps(PAGES)[:-1])
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="not one complete JSON array"
    ):
        cli.main(load_command())
    assert not warehouse.table("movies").exists()


def test_ascii_locale_does_not_corrupt_unicode_text(load_command, warehouse):
    command = [sys.executable, "-m", "reelwright", "--master=local[2]", *load_command()]
    env = {**os.environ, "LC_ALL": "C", "PYTHONPATH": os.pathsep.join(sys.path)}
    result = subprocess.run(
        command, env=env, capture_output=True, timeout=300, check=False
    )
    if result.returncode:
        assert (
            b"JVMs must use UTF-8" in result.stderr
            and not warehouse.table("movies").exists()
        )
    else:
        assert rows(warehouse.table("movies").read().select("starring")) == [
            ('["Zoë","Bo"]',)
        ]


def test_password_is_read_from_environment(load_command, monkeypatch):
    # The JDBC URL and credentials are dummy values, and no connection is opened.
    calls = []
    monkeypatch.setenv(cli.PASSWORD_ENV_VAR, "sesame")
    monkeypatch.setattr(cli.load, "load_warehouse", lambda *args: calls.append(args))
    cli.main(
        [
            *load_command(),
            "--target=jdbc:postgresql://db.example/films",
            "--option=user=loader",
        ]
    )
    assert calls[0][3] == {"user": "loader", "password": "sesame"}


def test_ingest(warehouse, tmp_path):
    (tmp_path / "lines.csv").write_text("1,2,3,4\nnone\n")
    cli.main(
        [
            "ingest",
            "ratings",
            f"--files={tmp_path}/lines.csv",
            f"--target={warehouse.root}",
        ]
    )
    assert warehouse.table(ingest.RATING_RECORDS).read().count() == 1


def test_load_files_handles_varying_headers_and_malformed_files(warehouse, tmp_path):
    files = {
        "infoboxes": [json.dumps(PAGES), "[{"],
        "catalog": [
            "id,adult,imdb_id,budget\n1,False,tt0000001,0\n",
            "budget,imdb_id,adult,id\n5,tt0000002,False,2\n",
        ],
        "ratings": ["userId,movieId,rating,timestamp\n7,1,4.5,100\nnone\n"],
    }
    for source, contents in files.items():
        (tmp_path / source).mkdir()
        for index, content in enumerate(contents):
            (tmp_path / source / f"file{index}").write_text(content)
    for _ in range(2):
        cli.main(
            [
                "load-files",
                *(f"--{s}={tmp_path / s}" for s in files),
                f"--target={warehouse.root}",
                "--label=May",
            ]
        )
    assert rows(warehouse.table("movies").read().select("kaggle_id", "budget")) == [
        (1, 2e6),
        (2, 5),
    ]
    assert rows(warehouse.table("ratings").read()) == [(7, 1, 4.5, 100)]


def scraped_summaries(warehouse):
    return (
        updates.scraped_films_table(warehouse)
        .read()
        .drop("url", "title")
        .select("*", "strings.*")
    )


@pytest.mark.parametrize(
    ("kind", "table", "definition"),
    [
        (
            "movies",
            lambda warehouse: warehouse.table(updates.MOVIE_CHANGES).read(),
            "refresh_movies",
        ),
        (
            "history",
            lambda warehouse: warehouse.table(updates.CATALOG_HISTORY).read(),
            "catalog_history",
        ),
        (
            "ratings",
            lambda warehouse: updates.current_ratings_table(warehouse).read(),
            "current_ratings",
        ),
        ("scrapes", scraped_summaries, "merge_new_scrapes"),
    ],
)
def test_update(warehouse, data_folders, kind, table, definition):
    cli.main(
        [
            "update",
            kind,
            f"--data={data_folders['awkward']}",
            f"--target={warehouse.root}",
        ]
    )
    expected = run_sql_definition(data_folders["awkward"], definition)
    assert_same_table(
        table(warehouse).select(expected.column_names).toArrow(), expected
    )


def test_stream(warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    csv_text = (
        "user_id,movie_id,rating,rated_epoch,delivered_on\n1,2,3.0,4,1970-03-01\n"
    )
    (tmp_path / "inbox" / "march.csv").write_text(csv_text)
    path_args = [f"--inbox={tmp_path}/inbox", f"--checkpoint={tmp_path}/progress"]
    cli.main(
        ["stream", "days", "--format=csv", *path_args, f"--target={warehouse.root}"]
    )
    assert rows(daily_ratings_table(warehouse).read()) == [
        (date(1970, 1, 1), 1, 3.0, 1)
    ]
    with pytest.raises(SystemExit, match="needs a folder"):
        cli.main(
            [
                "stream",
                "days",
                *path_args,
                "--target=jdbc:postgresql://db.example/films",
            ]
        )


def test_list_and_query(spark, data_folders, tmp_path, capsys):
    cli.main(["list"])
    assert "rating_histogram" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "rating_histogram",
            f"--data={data_folders['awkward']}",
            f"--output={tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 10
