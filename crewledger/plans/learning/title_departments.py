"""Predict a department from a job title.

The model is a feature lookup table, so training is an aggregation and prediction is a join. A known title gets its
most frequent department. An unseen title falls back to its highest-confidence word, then to the majority class.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger import layout
from crewledger.functions.conditions import holds
from crewledger.functions.text import ascii_lower, blank_to_null, code
from crewledger.operators.joins import lookup_join
from crewledger.operators.rows import delivered_once
from crewledger.plans.inputs import SourceTables
from crewledger.plans.learning.runs import record_run
from crewledger.sources.scratch import checkpointed
from crewledger.sources.warehouse import Warehouse

# Feature types, from least to most specific.
_ANY_TITLE, _WORD, _WHOLE_TITLE = range(3)
# Pseudo-count added to each feature's total, so that a word seen once or twice does not get a high confidence.
_CONFIDENCE_SMOOTHING = 5


def train_title_classifier(train_df: DataFrame) -> DataFrame:
    """Return each feature's most frequent department and ``confidence`` from ``title`` and ``department_id`` rows."""
    return (
        train_df.groupBy("title", "department_id")
        .count()
        .select(_extract_title_features(), "department_id", "count")
        .groupBy("kind", "clue", "department_id")
        .agg(F.sum("count").alias("count"))
        .groupBy("kind", "clue")
        .agg(
            F.min_by("department_id", F.struct(-F.col("count"), "department_id")).alias(
                "predicted_department"
            ),
            (F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)).alias(
                "confidence"
            ),
        )
    )


def predict_departments(model: DataFrame, df: DataFrame) -> DataFrame:
    """Add the ``predicted_department`` for each row's trimmed ``title``. Each distinct title is scored once."""
    features = df.select("title").distinct().select("title", _extract_title_features())
    prediction = F.max_by(
        "predicted_department", F.struct("kind", "confidence", "clue")
    ).alias("predicted_department")
    return lookup_join(
        df,
        lookup_join(features, model, ["kind", "clue"], "inner")
        .groupBy("title")
        .agg(prediction),
        ["title"],
    )


def _extract_title_features() -> Column:
    def build_feature(feature_type: int, text: Column) -> Column:
        return F.struct(F.lit(feature_type).alias("kind"), text.alias("clue"))

    title = ascii_lower("title")
    words = F.array_distinct(F.regexp_extract_all(title, F.lit(r"[\p{L}\p{N}]+"), 0))
    base_features = F.array(
        build_feature(_ANY_TITLE, F.lit("")), build_feature(_WHOLE_TITLE, title)
    )
    return F.inline(
        F.concat(
            base_features, F.transform(words, lambda word: build_feature(_WORD, word))
        )
    )


def department_from_title(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    learn_before: date = date(2026, 1, 1)
) -> DataFrame:
    """Train on the titles of earlier allocations, and predict departments for the later and unlabelled ones."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = SourceTables(spark, data_dir)
    titled_allocations = delivered_once(
        inputs.raw("hr_allocations"),
        blank_to_null("postitle").alias("title"),
        code("dept_code").alias("department_id"),
        "start_dt",
    ).filter(F.isnotnull("title"))
    labels = inputs.raw("departments").selectExpr(
        "department_id", "department_id AS actual_department"
    )
    dataset = checkpointed(lookup_join(titled_allocations, labels, ["department_id"]))
    is_training = holds(
        F.isnotnull("actual_department") & (F.col("start_dt") < F.lit(learn_before))
    )

    model = warehouse.replace(
        layout.TITLE_MODEL, train_title_classifier(dataset.filter(is_training))
    )
    predictions = predict_departments(model, dataset.filter(~is_training))
    predictions = checkpointed(
        predictions.select("row_id", "actual_department", "predicted_department")
    )
    is_correct = (F.col("actual_department") == F.col("predicted_department")).cast(
        "int"
    )
    metrics = predictions.agg(
        F.count("actual_department").alias("labelled_rows"),
        F.avg(is_correct).alias("accuracy"),
    )
    record_run(warehouse, "department_from_title", str(layout.TITLE_MODEL), metrics)
    return predictions
