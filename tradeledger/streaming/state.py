"""Per-batch state folders for ``foreachBatch`` jobs.

Every batch writes its outputs under ``{state}/{part}/batch={id}`` with overwrite, computed
only from the state of earlier batches and the batch itself. A batch that is replayed after a
failure therefore rewrites exactly the same files, and a restarted stream resumes from the
last committed batch without applying anything twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(state: str, part: str, batch_id: int) -> str:
    return f"{state}/{part}/batch={batch_id}"


def write_batch(df: DataFrame, state: str, part: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(state, part, batch_id))


def commit(spark: SparkSession, state: str, batch_id: int) -> None:
    """Marks a batch's state as complete; only committed batches are read back."""
    spark.range(1).select(F.lit(batch_id).cast("long").alias("committed")) \
        .write.mode("overwrite").parquet(batch_path(state, "commits", batch_id))


def last_committed(spark: SparkSession, state: str, before: int | None = None) -> int | None:
    try:
        commits = spark.read.parquet(f"{state}/commits")
    except AnalysisException:
        return None
    if before is not None:
        commits = commits.where(F.col("batch") < before)
    row = commits.agg(F.max("batch").alias("b")).collect()[0]
    return None if row["b"] is None else int(row["b"])


def read_part(spark: SparkSession, state: str, part: str, before: int | None = None,
              schema: str | None = None) -> DataFrame | None:
    """All batches of one state part that are committed and earlier than ``before``."""
    last = last_committed(spark, state, before)
    if last is None:
        return None
    try:
        df = spark.read.parquet(f"{state}/{part}")
    except AnalysisException:
        return None
    commits = spark.read.parquet(f"{state}/commits").select("batch")
    if before is not None:
        commits = commits.where(F.col("batch") < before)
    return df.join(commits, "batch", "left_semi")


def read_batch(spark: SparkSession, state: str, part: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(batch_path(state, part, batch_id))
