"""A seed dataset of labelled URLs, for teams that have not yet labelled their own.

The URLs are synthetic and use reserved top-level domains. Some blocked URLs are identifiable by host and
others only by path, like spam on a compromised site. Some benign URLs look suspicious (hard negatives).
"""

from __future__ import annotations

from importlib import resources

import pyarrow.csv
from pyspark.sql import DataFrame, SparkSession


def load_seed_url_labels(spark: SparkSession) -> DataFrame:
    """Load the bundled `labelled_urls.csv` as a DataFrame with `url` and `blocked` columns."""
    with resources.files(__package__).joinpath("labelled_urls.csv").open(
        "rb"
    ) as csv_file:
        return spark.createDataFrame(pyarrow.csv.read_csv(csv_file))
