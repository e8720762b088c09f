"""Training utilities shared by the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.grouping import union_by_name


def with_smoothing_examples(examples: DataFrame, num_classes: int) -> DataFrame:
    """Add one example per `label` with null features and a `weight` of one.

    This applies Laplace smoothing and allows a classifier to be fitted when a class has no examples.
    """
    labels = examples.sparkSession.range(num_classes, numPartitions=1)
    prior = labels.select(F.col("id").alias("label"), F.lit(1.0).alias("weight"))
    return union_by_name(examples, prior)
