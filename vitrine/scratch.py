"""Scratch storage and checkpoints that survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vitrine.errors import SettingsError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``, ready for checkpoints.

    Only a session on a single machine may leave it unset. It then gets a temporary folder, which
    is removed when the process ends.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise SettingsError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="vitrine-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            checkpoint_dir = Path(temp_dir).as_uri()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Generate a directory or namespace name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{generate_unique_name(prefix)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory and truncate the lineage."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Checkpoint ``rows`` as Parquet so that the optimizer has accurate size statistics.

    A regular checkpoint inherits the size estimate of its source plan, which is raised to a power
    on every iteration of a self-join loop.
    """
    spark = rows.sparkSession
    path = generate_scratch_path(spark, "checkpoint")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows = rows.select("*").persist()
    try:
        yield rows
    finally:
        rows.unpersist()
