"""Spark session setup for the jobs, which can also run in any caller-provided session."""

import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Landed files are mostly tiny. Spark's 4 MB default would create one task per 32 files.
    "spark.sql.files.openCostInBytes": "256k",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batches and graph iterations repeat their plans. These two settings enable codegen reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("larderline").config(
        map={**DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 3 MB, unless the session already sets a limit.

    Whole documents fill Spark's 64 MB default, and each task holds several off-heap copies of a
    batch. Spark reads the limit at execution time, so it is left set. It does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 3 * 1024 * 1024)


def is_local(spark: SparkSession) -> bool:
    """Return whether all tasks run on this machine and can therefore access its filesystem."""
    return spark.sparkContext.master.startswith(
        ("local", "spark://localhost:", "spark://127.")
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session is given one if it has none."""
    context = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="larderline-"))
    return context.getCheckpointDir()
