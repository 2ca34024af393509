"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallywatch.sources.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared directory set by `spark.checkpoint.dir`, optional only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        root = TemporaryFolder(spark, tempfile.gettempdir()).path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


class Scratch:
    """A temporary directory in shared storage.

    As a context manager it is deleted on exit, which keeps a long-running job from filling the
    disk. Otherwise it lasts until the application ends, so lazily evaluated results stay readable.
    """

    def __init__(self, spark: SparkSession):
        self._folder = TemporaryFolder(spark, get_shared_root(spark))
        self._numbers = count(1)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        return f"{self._folder.path}/{next(self._numbers)}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back to truncate its lineage.

        Unlike a checkpoint, this allows column pruning and gives Spark accurate size statistics.
        """
        path = self.new_path()
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def materialize_counted(
        self, df: DataFrame, weight: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Materialize `df` and compute its row count, or the sum of `weight`, in the same job."""
        observation = Observation()
        total = F.count(F.lit(1)) if weight is None else F.sum(weight)
        materialized_df = self.materialize(
            df.observe(observation, total.alias("total"))
        )
        return materialized_df, observation.get["total"] or 0


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` for the application's lifetime, so returned DataFrames can depend on it."""
    return Scratch(df.sparkSession).materialize(df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, preserving its partitioning and row order."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()
