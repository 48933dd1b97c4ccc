"""Training run tracking: the storage location and evaluation metrics of each trained model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger import layout
from crewledger.sources.warehouse import Warehouse, with_write_timestamp


def record_run(
    warehouse: Warehouse, model_name: str, location: str, metrics: DataFrame
) -> None:
    """Unpivot the single-row ``metrics`` DataFrame and append one row per metric to the model runs table."""
    metric_values = metrics.select(
        *(F.col(name).cast("double") for name in metrics.columns)
    )
    unpivoted = metric_values.unpivot([], None, "metric", "value")
    run_rows = unpivoted.select(
        F.lit(model_name).alias("model"),
        F.lit(location).alias("location"),
        "metric",
        "value",
    )
    warehouse.append(layout.MODEL_RUNS, with_write_timestamp(run_rows, "trained_at"))


def get_latest_model_path(warehouse: Warehouse, model_name: str) -> str:
    """Return the model's storage location from its most recent training run."""
    runs = warehouse.read(layout.MODEL_RUNS).filter(F.col("model") == model_name)
    location = runs.agg(F.max_by("location", "trained_at")).first()[0]
    if location is None:
        raise LookupError(f"Model {model_name} has not been trained.")
    return location
