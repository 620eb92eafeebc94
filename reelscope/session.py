"""Session helpers: the shared work folder and lineage cuts.

Jobs that persist intermediate tables or cut long lineages write into the
folder that the cluster names in ``spark.checkpoint.dir``. That folder must be
shared by all executors (HDFS, S3, a network mount). Where it is unset, they
write into a folder of the warehouse, which all executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, or one in the warehouse if none is set."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isEmpty():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc._jsc.sc().getCheckpointDir()
    if not current.isEmpty():
        return current.get().rstrip("/")
    # The warehouse is shared by all executors too.
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc._jsc.sc().getCheckpointDir().get().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run's table."""
    return f"{shared_dir(spark)}/reelscope-work/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a local checkpoint or a cache.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
