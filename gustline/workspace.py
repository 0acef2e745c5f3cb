"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``, or else its context's checkpoint folder.

    Only a local session may have neither; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or get_local_temp_folder(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def get_local_temp_folder(master: str) -> str:
    """Create a local temporary directory. Raise outside local mode, since remote executors cannot access it."""
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="gustline-")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/gustline/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and truncate the lineage. Use for results that are read more than once."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    # This coalesce merges no partitions. It hides any sort order, which breaks cached table pruning in Spark 4.1.
    cached_df = rows.coalesce(2**31 - 1).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
