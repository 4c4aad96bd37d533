"""Test that Spark physical plans avoid operators that do not scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame
from stratafit.plans.ratings.archives import ArchiveLoader
from stratafit.plans.ratings.effects import user_effects
from stratafit.plans.ratings.exploration import rating_crowd_context
from stratafit.plans.ratings.preparation import (
    rating_quantile_split,
    ratings_with_movies,
)
from stratafit.sources.folders import read_archive_folder
from stratafit.storage.tables import OutputFolder
from tests.support import sample_dir, write_files, make_zip

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window .*\n.*Sort .*\n.*SinglePartition"
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write, collect and toArrow call, including intermediate ones."""
    captured_plans = []

    def patch_action(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(get_physical_plan(get_df(self)))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    patch_action(DataFrame, "collect", lambda df: df)
    patch_action(DataFrame, "toArrow", lambda df: df)
    return captured_plans


def test_plan_pattern_detects_unscalable_operators(spark):
    df = spark.range(9)
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_physical_plan(df.select(F.row_number().over(Window.orderBy(-df.id))))
    )
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_physical_plan(df.join(df.toDF("other"), F.expr("id < other")))
    )


def test_archive_loader_extracts_and_parses_once_without_caching(
    spark, plans, tmp_path
):
    members = {
        "export/ratings.dat": b"1::2::3::4\nbad",
        "export/movies.dat": b"2::Title::Drama",
    }
    write_files(tmp_path, {"export-1.zip": make_zip(members)})
    ArchiveLoader(OutputFolder(spark)).load(read_archive_folder(spark, tmp_path))
    plan_text = "".join(plans)
    assert (
        plan_text.count("MapInArrow"),
        plan_text.count(r"*+\r?\z"),
        plan_text.count("InMemoryTableScan"),
    ) == (1, 1, 0)


def test_quantile_split_does_not_shuffle(spark):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        rating_quantile_split(spark, sample_dir())
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, plans):
    user_effects(spark, sample_dir())
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plans[0]
    assert "GreaterThanOrEqual(rating,0.5)" in plans[0]


def test_catalogue_above_broadcast_threshold_uses_salted_join(
    spark, plans, without_broadcast
):
    ratings_with_movies(spark, sample_dir())
    assert re.search(r"SortMergeJoin \[movie_id#\d+L, _salt#\d+]", plans[-1])


def test_history_windows_partition_by_slice_with_constant_folded_boundaries(spark):
    plan = get_physical_plan(rating_crowd_context(spark, sample_dir()))
    assert re.search(r"hashpartitioning\(movie_id#\d+L, _slice#\d+", plan)
    assert "from_json" not in plan
