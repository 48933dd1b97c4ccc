"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="crewledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path on shared storage."""
    return f"{checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to avoid recomputation in plans that read it more than once."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialise_as_parquet(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, for use between loop iterations.

    Unlike a checkpoint, this gives the optimiser accurate size statistics. Estimates carried across iterations
    multiply with every join, until planning costs more than execution.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path, partitionBy=list(partition_columns))
    return df.sparkSession.read.schema(df.schema).parquet(path)
