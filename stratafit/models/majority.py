"""Baseline classifier that always predicts the most frequent class."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.models.task import ClassificationTask


@dataclass(frozen=True)
class MajorityModel:
    """The most frequent training class and its share of the rows. Both are None if the training set is empty."""

    prediction: str | None
    share: float | None

    @classmethod
    def fit(cls, task: ClassificationTask, train_df: DataFrame) -> MajorityModel:
        """Find the majority class in a single pass over the training rows."""
        class_counts = dict(
            task.examples(train_df).groupBy("class_no").count().collect()
        )
        if not class_counts:
            return cls(None, None)
        majority_class = max(sorted(class_counts), key=class_counts.get)
        return cls(
            task.classes[majority_class],
            class_counts[majority_class] / sum(class_counts.values()),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the majority class as a constant `prediction` column."""
        return df.withColumn("prediction", F.lit(self.prediction).cast("string"))
