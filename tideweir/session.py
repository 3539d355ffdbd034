"""Spark session setup, and the shared checkpoint directory that lets intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tideweir.folders import Location

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark delete checkpoint files from `truncate_lineage` once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    # Without its native library, Hadoop spawns a process for every local file it creates or renames.
    # These settings avoid the checksum files and symlink lookups that double that cost.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.LocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_REPARTITION_MIN_BYTES = 1 << 20
_REPARTITION_MAX_BYTES_PER_SLOT = 4 << 20


def build_session(
    app_name: str = "tideweir",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a SparkSession tuned for this library. The tuning does not affect results."""
    local_settings = LOCAL_SETTINGS if master and _is_local(master) else {}
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if local_settings:
        # Hadoop's RawLocalFileSystem also skips checksums, but Spark's state store does not support it.
        fs = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem").getLocal(
            spark._jsc.hadoopConfiguration()
        )
        fs.setWriteChecksum(False)
        fs.setVerifyChecksum(False)
    return spark


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tideweir-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a temporary path from `new_work_dir` and delete it on exit."""
    work_dir = Location(spark, new_work_dir(spark, name))
    try:
        yield work_dir.path
    finally:
        work_dir.remove()


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that all downstream actions see the same data."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    # Without this, even a small DataFrame keeps all its shuffle partitions and later writes one file for each.
    with overridden(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shuffled(rows: DataFrame, tasks: int, *key: str) -> DataFrame:
    """Repartition ``rows`` by ``key`` into at least ``tasks`` partitions, ignoring the shuffle partition setting.

    If ``tasks`` is 1 or less, Spark chooses the partition count.
    """
    if tasks <= 1:
        return rows.repartition(*key)
    return rows.repartition(
        max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *key
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate the optimizer uses to choose broadcast joins. It is very large without statistics."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition across all task slots before work that costs far more per row than a shuffle.

    Large inputs already have enough splits and tiny ones are not worth shuffling, so both are returned unchanged.
    """
    num_slots = rows.sparkSession.sparkContext.defaultParallelism
    if (
        rows.isStreaming
        or not _REPARTITION_MIN_BYTES
        < estimate_size_bytes(rows)
        < num_slots * _REPARTITION_MAX_BYTES_PER_SLOT
    ):
        return rows
    return rows.repartition(num_slots)
