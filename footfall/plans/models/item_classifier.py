"""Predict a division for item codes that the prefix rules classify as Others."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.divisions import DIVISIONS, OTHERS, division_of
from footfall.functions.text import split_list_items
from footfall.plans.models.training import with_smoothing_examples


def select_items_to_classify(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Return logged items that match no rule, plus labelled items held out for testing."""
    logged_items = events.select(
        F.explode(split_list_items("item_id")).alias("item")
    ).distinct()
    holdout_items = labels.where("held_out").select("item")
    return (
        logged_items.where(division_of("item") == OTHERS)
        .unionByName(holdout_items)
        .distinct()
    )


def train(labels: DataFrame) -> PipelineModel:
    """Fit a logistic regression on valid manual labels, excluding the holdout set."""
    label = F.array_position(F.lit(list(DIVISIONS)), F.col("division")) - 1
    examples = labels.where(~F.col("held_out") & (label >= 0)).select(
        "item", label.alias("label"), F.lit(1.0).alias("weight")
    )
    stages = [
        HashingTF(
            numFeatures=4096, binary=True, inputCol="tokens", outputCol="features"
        ),
        LogisticRegression(
            weightCol="weight", regParam=0.005, standardization=False, tol=1e-4
        ),
    ]
    smoothed = with_smoothing_examples(examples, len(list(DIVISIONS)))
    return Pipeline(stages=stages).fit(smoothed.withColumn("tokens", _feature_tokens()))


def predict(items: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each item's most likely division and its predicted probability."""
    division = F.get(F.lit(list(DIVISIONS)), F.col("prediction").cast("int"))
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return model.transform(items.withColumn("tokens", _feature_tokens())).select(
        "item", division.alias("predicted_division"), confidence.alias("confidence")
    )


def _feature_tokens() -> Column:
    """Tokenize an item code after normalizing case, padding and model numbers.

    The tokens are its product line, the rule-based division of the cleaned code, and its trigrams.
    """
    code = F.lower(F.trim("item"))
    masked_code = F.concat(
        F.lit("^"), F.regexp_replace(code, "[0-9]+[a-z]?", "#"), F.lit("$")
    )
    line_token = F.concat(F.lit("line "), F.substring_index(masked_code, "#", 1))
    rule_token = F.concat(F.lit("rule "), division_of(code))
    trigrams = F.regexp_extract_all(masked_code, F.lit("(?s)(?=(...))"), 1)
    return F.coalesce(F.concat(F.array(line_token, rule_token), trigrams), F.array())
