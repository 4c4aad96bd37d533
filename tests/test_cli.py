"""Tests for the command-line interface."""

from __future__ import annotations

import re
from pathlib import Path

from stratafit.cli import build_parser, find_jobs, main
from tests.support import sample_dir

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_passes_options_to_job_and_writes_result(spark, tmp_path):
    main(
        [
            "most_rated_movies",
            sample_dir(),
            "--n-movies",
            "3",
            "--result",
            str(tmp_path / "top"),
            "--format",
            "csv",
        ]
    )
    assert sorted(
        row.place
        for row in spark.read.csv(str(tmp_path / "top"), header=True).collect()
    ) == ["1", "2", "3"]


def test_prints_result_and_saves_output_tables(spark, tmp_path, capsys):
    main(["patient_cleaning", sample_dir(), "--output-dir", str(tmp_path)])
    assert "class_code" in capsys.readouterr().out
    assert {path.name for path in tmp_path.iterdir()} == {
        "clean_patients",
        "dropped_patients",
    }


def test_all_jobs_are_listed_in_help_and_readme():
    usage = build_parser().format_help()
    assert [
        name for name in find_jobs() if name not in usage or f"`{name}`" not in README
    ] == []


def test_readme_example_runs_on_custom_data(spark, capsys):
    orders_df = spark.range(400).selectExpr(
        *(
            "id AS order_id",
            "id % 7 AS shop",
            "id % 11 AS product",
            "int(id % 13) AS weight",
            "rand(2) AS price",
        ),
        *(
            "double(1 + product % 5) AS stars",
            "if(price > 0.5, 'returned', 'kept') AS outcome",
        ),
    )
    [example] = [
        code
        for code in re.findall(r"```python\n(.*?)```", README, re.DOTALL)
        if "orders" in code
    ]
    exec(example, {"orders": orders_df})
    assert {"kappa", "rmse_scored"} <= set(re.findall(r"\w+", capsys.readouterr().out))
