"""Temporary storage and checkpoints scoped to a single run."""

import uuid

from pyspark.sql import SparkSession

from tillstream.jobs.system import ShopSystem
from tillstream.scratch import create_scratch_folder
from tillstream.sources.warehouse import DEFAULT_DATABASE
from tillstream.streaming.runner import StreamRunConfig


def create_temp_system(spark: SparkSession, database: str | None = None) -> ShopSystem:
    """Create an empty `ShopSystem` in a scratch directory, with a unique database by default."""
    database = database or f"{DEFAULT_DATABASE}_{uuid.uuid4().hex[:12]}"
    return ShopSystem(spark, create_scratch_folder(spark, "shop"), database)


def create_temp_run(spark: SparkSession) -> StreamRunConfig:
    """Create a run config with a fresh checkpoint that stops after processing available data."""
    return StreamRunConfig(create_scratch_folder(spark, "checkpoint"))
