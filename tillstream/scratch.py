"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillstream.session import is_local_mode
from tillstream.sources.files import resolve


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique folder under the scratch root that is deleted when the application exits."""
    filesystem, path = resolve(
        spark, f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return path.toString()


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, using `read_session` if given.

    This truncates the lineage and lets the optimizer plan joins using the table's actual size.
    """
    return _read_materialized(
        df, create_scratch_folder(df.sparkSession, "stage"), read_session
    )


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize `df` and also return the named aggregate metrics observed during the write."""
    return IterationCheckpointer().store(df, *metrics)


class IterationCheckpointer:
    """Checkpoints the results of an iterative computation, retaining only the latest."""

    def __init__(self) -> None:
        self._folder = None

    def store(self, df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
        """Materialize `df` like `materialize_with_metrics`, then delete the previous checkpoint."""
        spark = df.sparkSession
        observation = Observation()
        previous_folder, self._folder = self._folder, create_scratch_folder(
            spark, "stage"
        )
        materialized = _read_materialized(
            df.observe(observation, *metrics), self._folder
        )
        if previous_folder:
            filesystem, path = resolve(spark, previous_folder)
            filesystem.delete(path, True)
        return materialized, observation.get


def _read_materialized(
    df: DataFrame, folder: str, read_session: SparkSession | None = None
) -> DataFrame:
    df.write.mode("append").parquet(folder, compression="zstd")
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(folder)
