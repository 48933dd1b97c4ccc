"""Staffing request reports: approval backlog and lead times."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.domain import REPORT_DATE
from crewledger.functions.text import is_not_blank
from crewledger.operators.distributions import histogram, observation_count, percentile
from crewledger.operators.joins import lookup_join
from crewledger.plans.inputs import SourceTables, get_latest_requests
from crewledger.sources.warehouse import Warehouse


def request_progress(request_rows: DataFrame) -> DataFrame:
    """Return the latest version of each request, with its ``first_sent`` and ``first_approved`` dates."""
    sent_date = F.col("inserted_at").cast("date")
    return get_latest_requests(
        request_rows,
        first_sent=F.min(sent_date),
        first_approved=F.min(F.when(is_not_blank("approved_by"), sent_date)),
    )


def pending_request_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: date = REPORT_DATE
) -> DataFrame:
    """Report the count and age of requests pending approval, by their position's department and change type."""
    inputs = SourceTables(spark, data_dir)
    pending = (
        request_progress(inputs.known_request_rows(warehouse))
        .filter(~is_not_blank("approved_by"))
        .select(
            "position_id",
            "change_type",
            "effective_date",
            F.datediff(F.lit(as_of), "first_sent").alias("age"),
        )
    )
    return (
        lookup_join(
            pending,
            inputs.seats.select("position_id", "department_id"),
            ["position_id"],
        )
        .groupBy("department_id", "change_type")
        .agg(
            F.count("*").alias("pending"),
            F.count_if(F.col("effective_date") < F.lit(as_of)).alias("overdue"),
            F.max("age").alias("oldest_days"),
            F.avg("age").alias("mean_age_days"),
        )
    )


def request_lead_times(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarize request lead times and approval wait times by month and change type."""
    requests = (
        request_progress(SourceTables(spark, data_dir).known_request_rows(warehouse))
        .select(
            F.trunc("request_date", "month").alias("month"),
            "change_type",
            F.datediff("effective_date", "request_date").alias("lead"),
            F.datediff("first_approved", "first_sent").alias("wait"),
        )
        .filter(F.isnotnull("lead"))
    )
    lead_time_histogram = histogram(
        requests,
        ["month", "change_type"],
        "lead",
        backdated=F.count_if(F.col("lead") < 0),
        waited=F.sum("wait"),
        approved=F.count("wait"),
    )
    return lead_time_histogram.agg(
        observation_count().alias("requests"),
        F.sum("backdated").alias("backdated"),
        percentile("lead", 50).alias("median_lead_days"),
        F.try_divide(F.sum("waited"), F.sum("approved")).alias("mean_wait_days"),
    )
