"""Session settings and the shared work folder used for staged tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  AQE coalesces small shuffles and splits skewed join
# partitions at run time; Arrow batches stay small because one XML document can be large.
# The fact stream de-duplicates triples without a watermark, so its state grows with the
# graph: RocksDB keeps that state on local disk, with changelogs in the checkpoint, instead
# of in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "loomgraph",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:  # else the cluster's own setting holds
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged tables and streaming state.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the folder set with
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without one gets a fresh
    local folder; on a cluster a missing setting is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="loomgraph-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


# Folders and tables staged by the running job.  Every thread has its own, so jobs that run side by
# side, such as a stream and a query, never remove each other's.
_staged: ContextVar[list[tuple[SparkSession, str, str | None]] | None] = ContextVar("staged", default=None)


def _remember(spark: SparkSession, path: str, table: str | None = None) -> None:
    job = _staged.get()
    if job is not None:
        job.append((spark, path, table))


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at a path of the cluster's storage."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder.  Callers pass only folders that they made themselves in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Remove everything staged inside the block, or the decorated function, when it ends.

    For jobs that write their results: no DataFrame that they return may read a staged table.
    """
    token = _staged.set([])
    try:
        yield
    finally:
        for spark, path, table in _staged.get():
            if table:
                spark.sql(f"DROP TABLE IF EXISTS {table}")
            remove_folder(spark, path)
        _staged.reset(token)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the work folder and read it back.

    This materialises an intermediate result that several branches read, cuts its lineage,
    and lets each reader prune columns and push filters into the scan.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    _remember(spark, path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def stage_clustered(df: DataFrame, name: str, key: str, buckets: int | None = None
                    ) -> DataFrame:
    """Like ``stage``, but written as a table bucketed and sorted by ``key``.

    Later joins and groupings on ``key`` (plus any further columns) between tables derived
    from this one then need no shuffle: the scan already delivers the rows clustered by key.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = fresh_path(spark, name)
    table = f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    _remember(spark, path, table)
    (df.write.bucketBy(n, key).sortBy(key).option("path", path).format("parquet")
     .saveAsTable(table))
    return spark.table(table)
