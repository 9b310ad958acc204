"""Where jobs write their results.

Outputs go under the shared folder that the session names in ``spark.checkpoint.dir``, one
fresh folder per job run, so that reruns never overwrite each other and nothing lands on a
machine-local disk of a cluster. Only a local session without that setting gets a folder of
its own, under the system's temporary folder.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for local sessions that lack one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="tradeledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/tradeledger/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a result and read it back: the lineage is cut and later reads are cheap."""
    write_table(df, path, mode="overwrite")
    return df.sparkSession.read.parquet(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes an intermediate result as parquet under the session's shared checkpoint folder
    and reads it back: the lineage is cut like a checkpoint, and the plan that reads it
    carries nothing of the plan that wrote it."""
    spark = df.sparkSession
    path = f"{work_root(spark)}/tradeledger/stage/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def run_concurrently(*steps: Callable[[], object], workers: int = 8) -> list[object]:
    """Runs independent write steps as concurrent Spark jobs (the scheduler shares the
    cluster between them) and returns their results in order; the first error is raised."""
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=min(workers, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
