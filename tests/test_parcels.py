"""Test that the row batches shuffled between spatial regions are compact and lossless."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from stratafit.models import knn
from stratafit.models.task import ClassificationTask
from stratafit.operators import parcels
from stratafit.storage.scratch import materialize
from tests.support import shuffled_bytes, written_plans

TASK = ClassificationTask(("v", "w", "x", "y", "z"), "label", ("a", "b"))


def make_resampled_points(spark, n_points):
    points_df = spark.range(n_points).selectExpr(
        *(f"randn({100 * i}) AS {name}" for i, name in enumerate(TASK.features)),
        "1L AS class_no",
        "transform(sequence(1, 25), i -> pmod(xxhash64(id, i), 3) * if(id = 0, 500, 1)) AS weights",
    )
    return materialize(
        points_df.selectExpr(
            "*", "transform(weights, w -> bigint(w = 0)) AS out_of_bag"
        )
    )


@pytest.mark.parametrize("n", [0, 1, 500])
def test_codec_round_trips_rows_by_cell_and_shard(monkeypatch, n):
    monkeypatch.setattr(parcels, "ROWS_PER_PARCEL", 32)
    payload = pa.Table.from_pylist(
        [
            {
                "x": i / 7,
                "weights": [i, 2**40],
                "about": {"note": "é" * i if i % 5 else None},
            }
            for i in range(500)
        ]
    )[:n]
    cell = np.arange(n) % 3
    shard = np.arange(n) % 2
    codec = parcels.RowBatchCodec(payload.schema)
    packed = codec.pack(
        payload.append_column("cell", [cell]).append_column("shard", [shard])
    )
    assert all(len(codec.unpack(packed[i : i + 1])) <= 32 for i in range(len(packed)))
    for target_cell, target_shard in np.ndindex(3, 2):
        unpacked = codec.unpack(
            packed.filter(
                (pc.field("cell") == target_cell) & (pc.field("shard") == target_shard)
            )
        )
        assert unpacked == payload.filter(
            (cell == target_cell) & (shard == target_shard)
        )


def test_tuning_shuffles_queries_and_candidates_in_batches(spark):
    points_df = make_resampled_points(spark, 8000)
    with shuffled_bytes(spark) as shuffle_sizes:
        scores_df = materialize(
            knn.out_of_bag_scores(TASK, points_df, [4, 44], cell_size=64)
        )
    assert [row.accuracy for row in scores_df.collect()] == [1.0] * 50
    assert sum(shuffle_sizes) < 8000 * 1150


def test_tuning_writes_weights_of_materialized_points_only_to_index(spark):
    points_df = make_resampled_points(spark, 500)
    with written_plans() as plans:
        knn.out_of_bag_scores(TASK, points_df, [4], cell_size=64)
    assert sum("weights" in plan and "Exchange" not in plan for plan in plans) == 1
