"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from cotaste import cli
from cotaste.queries.catalogue import QUERIES
from tests.odd_tables import write_tables
from tests.support import EDGES_SCHEMA, assert_rows_equal, write_lines, read_output_text


@pytest.mark.parametrize("name", cli.JOBS)
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"cotaste {name}" in capsys.readouterr().out


def test_catalogue_lists_every_job_and_query():
    text = (Path(__file__).parents[1] / "docs/catalogue.md").read_text(encoding="utf-8")
    assert [name for name in [*cli.JOBS, *QUERIES] if f"| `{name}` |" not in text] == []


@pytest.mark.usefixtures("spark")
def test_batch_job_accepts_options_and_prints_report(tmp_path, capsys):
    ratings_path = write_lines(tmp_path / "r.csv", ["u,i,r,t", "1,5,3,0", "1,6,3,0"])
    truth_path = write_lines(tmp_path / "truth.csv", ["6,5"])
    output_path = str(tmp_path / "out")
    cli.main(
        [
            "similar-items-cosine",
            ratings_path,
            output_path,
            "--truth-path",
            truth_path,
            "--threshold",
            "0.9",
        ]
    )
    assert read_output_text(output_path) == "5,6,1.0\n"
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["pair_recall"] == 1


def test_recommendation_jobs_write_parquet(spark, tmp_path):
    ratings_path = write_lines(
        tmp_path / "r.csv",
        ["u,i,r,t", "1,5,1,", "1,6,2,", "2,5,4,", "2,6,5,", "3,5,3,"],
    )
    output_path = str(tmp_path / "out")
    cli.main(["top-similar-items", ratings_path, output_path, "--k", "1"])
    assert_rows_equal(
        spark.read.parquet(output_path),
        [(5, 1, 6, 0.816496581), (6, 1, 5, 0.816496581)],
    )
    cli.main(
        [
            "recommend-from-items",
            ratings_path,
            write_lines(tmp_path / "pairs.csv", ["5,6"]),
            output_path,
        ]
    )
    assert_rows_equal(spark.read.parquet(output_path), [(3, 1, 6, 3.0)])
    cli.main(["bought-together-rules", ratings_path, "2", output_path])
    assert_rows_equal(
        spark.read.parquet(output_path),
        [(["5"], "6", 2, 2 / 3, 1.0), (["6"], "5", 2, 1.0, 1.0)],
    )


def test_edge_betweenness_supports_approximation(frame, tmp_path):
    edges_path = str(tmp_path / "edges")
    output_path = str(tmp_path / "out")
    frame(EDGES_SCHEMA, [(1, 2)]).write.parquet(edges_path)
    cli.main(["edge-betweenness", edges_path, output_path, "--edge-error", "0.05"])
    assert read_output_text(output_path) == "(1,2,1.0)\n"


def test_run_query_executes_named_query(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", {"ratings": [(1, 7, 8, 3.0), (2, 7, 8, None)]}
    )
    cli.main(["run-query", "distinct_entities", data_dir, str(tmp_path / "out")])
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [(1, 1, 1, 2)])


@pytest.mark.usefixtures("spark")
def test_invalid_arguments_exit_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["run-query", "unknown", str(tmp_path), str(tmp_path / "out")])
    assert "Choose from: als_evaluation" in capsys.readouterr().err

    existing_file = write_lines(tmp_path / "notes.txt", ["keep me"])
    with pytest.raises(SystemExit, match="1"):
        cli.main(["edge-betweenness", str(tmp_path / "never read"), existing_file])
    assert "holds data that no job of this library wrote" in capsys.readouterr().err


def test_streaming_job_with_once_processes_available_data_and_stops(
    spark, tmp_path, capsys
):
    source_path = write_lines(tmp_path / "ids.txt", ["12", "40", "not an id"])
    options = [
        "--format",
        "text",
        "--once",
        "--length",
        "10",
        "--slide",
        "5",
        "--option",
        "latestFirst=true",
    ]
    cli.main(
        [
            "stream-visitor-estimate",
            source_path,
            str(tmp_path / "out"),
            "--echo",
            *options,
        ]
    )
    console_output, _ = capsys.readouterr().out.split("window_start")[1:]
    assert console_output.count("|8 ") == 1
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/windows")).select("estimate"),
        [(8,), (8,)],
    )
