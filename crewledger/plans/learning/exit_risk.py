"""Predict whether a new hire leaves within a year, using logistic regression on employee and position features."""

import uuid
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.domain import HISTORY_START
from crewledger.operators.joins import lookup_join
from crewledger.operators.rows import stack
from crewledger.operators.timelines import clip
from crewledger.plans.inputs import SourceTables
from crewledger.plans.learning.runs import get_latest_model_path, record_run
from crewledger.session import run_concurrently
from crewledger.sources.scratch import checkpointed
from crewledger.sources.warehouse import Warehouse

MODEL_NAME = "early_exit_risk"
EARLY_EXIT_DAYS = 365

# Features are crossed with employee type, as effects vary by type: internships end on schedule in any department.
_FEATURES = {
    "by_type": ["employee_type"],
    "by_department": ["employee_type", "department_id"],
    "by_band": ["employee_type", "budgeted_salary_band"],
    "by_rank": ["employee_type", "is_manager_position"],
}
# Precision of the Gaussian prior on each coefficient; it shrinks small departments towards their employee type's rate.
_PRIOR_PRECISION = 8.0
# Holdout metrics stop improving after about half this many iterations.
_MAX_ITERATIONS = 30


def label_hires(employees: DataFrame, positions: DataFrame) -> DataFrame:
    """Return employees with valid dates, with their position attributes and the ``left_early`` label."""
    hires = clip(employees).select(
        *("employee_id", "hire_date", "employee_type", "department_id", "position_id"),
        (F.datediff("end", "start") < EARLY_EXIT_DAYS).alias("left_early"),
    )
    return lookup_join(
        hires,
        positions.select("position_id", "budgeted_salary_band", "is_manager_position"),
        ["position_id"],
    )


def train(hires: DataFrame) -> PipelineModel:
    """Fit the model. Hires are pre-aggregated by features and label, so solver cost does not grow with headcount."""
    train_df = (
        _with_features(hires)
        .groupBy(*_FEATURES, F.col("left_early").cast("double").alias("label"))
        .count()
    )
    # One pseudo-observation per class keeps the fit defined when the training data is empty or has a single class.
    pseudo_rows = hires.sparkSession.range(2, numPartitions=1).selectExpr(
        "CAST(id AS double) AS label", "1L AS count"
    )
    train_df = checkpointed(stack([train_df, pseudo_rows]))
    penalty = _PRIOR_PRECISION / train_df.agg(F.sum("count")).first()[0]
    regression = LogisticRegression(
        weightCol="count",
        regParam=penalty,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=1 << 12
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def score(model: PipelineModel, hires: DataFrame) -> DataFrame:
    """Add the predicted ``risk`` to each hire. Feature values not seen in training have no effect."""
    predictions = model.transform(_with_features(hires))
    return predictions.select(
        *hires.columns, vector_to_array("probability")[1].alias("risk")
    )


def load_latest_model(warehouse: Warehouse) -> PipelineModel:
    """Load the most recently trained model from the warehouse."""
    return PipelineModel.load(get_latest_model_path(warehouse, MODEL_NAME))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics for scored hires whose outcome is known."""
    outcomes = predictions.select(
        "risk", F.col("left_early").cast("double").alias("label")
    )
    auc = (
        None
        if outcomes.isEmpty()
        else BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(outcomes)
    )
    return outcomes.agg(
        F.count("*").alias("scored_hires"),
        F.lit(auc).alias("area_under_roc"),
        F.avg(F.pow(F.col("risk") - F.col("label"), 2)).alias("brier_score"),
        F.avg("risk").alias("mean_risk"),
        F.avg("label").alias("actual_share"),
    )


def _with_features(hires: DataFrame) -> DataFrame:
    return hires.withColumns(
        {name: F.concat_ws("|", *columns) for name, columns in _FEATURES.items()}
    )


def early_exit_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    learn_from: date = HISTORY_START,
    learn_through: date = date(2024, 6, 30),
    score_through: date = date(2025, 6, 30),
) -> DataFrame:
    """Train the early exit model on past hires, score later hires, and save the model with its metrics."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = SourceTables(spark, data_dir)
    hire_date = F.col("hire_date")
    hires = label_hires(inputs.employees, inputs.seats).filter(
        hire_date.between(F.lit(learn_from), F.lit(score_through))
    )
    hires = checkpointed(hires)
    model = train(hires.filter(hire_date <= F.lit(learn_through)))
    scored = score(model, hires.filter(hire_date > F.lit(learn_through))).select(
        "employee_id", "left_early", "risk"
    )

    model_path = warehouse.folder("models", f"{MODEL_NAME}-{uuid.uuid4().hex}")
    _, metrics = run_concurrently(
        spark, lambda: model.save(model_path), lambda: evaluate_predictions(scored)
    )
    record_run(warehouse, MODEL_NAME, model_path, metrics)
    return scored
