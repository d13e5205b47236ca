"""Scratch space in ``spark.checkpoint.dir``, which every executor can reach and none can lose."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from chaintape.sources.files import OwnFolder


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="chaintape-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Create an empty, uniquely named scratch directory."""
    return OwnFolder(spark, f"{get_scratch_root(spark)}/chaintape", prefix)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path that does not exist yet."""
    return f"{create_scratch_folder(spark, name).path}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, folder: OwnFolder | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in ``folder``, or in a new directory that is not cleaned up.

    This enables column pruning and gives Spark accurate size statistics for join planning, so a
    small result is broadcast and the other side of the join avoids a shuffle.
    """
    path = f"{(folder or create_scratch_folder(df.sparkSession, 'stage')).path}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
