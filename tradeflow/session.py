"""Session helpers: building a session for tools and tests, and locating shared storage.

Jobs never pick a machine-local folder on their own: intermediate results and
checkpoints go under the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = "local[*]", app_name: str = "tradeflow",
                  shuffle_partitions: int | None = 8, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffles and splits skewed partitions,
    which matters because one symbol can carry a large share of all trades.
    Coalesced partitions may be as small as 64 KB: writes partitioned by date
    open a file per date and task, so a small table still needs several tasks.
    Listing a table's partition folders runs as at most 64 tasks instead of one
    task per folder (thousands for a table partitioned by date). Without ``master``
    or ``shuffle_partitions``, what ``spark-submit`` was given stays.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
               .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")
               .config("spark.sql.session.timeZone", "UTC"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from the session (``spark.checkpoint.dir``) or from an
    earlier ``setCheckpointDir``. Where neither is set, it lies in the warehouse
    (``spark.sql.warehouse.dir``), which all executors share as well.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.getCheckpointDir():
        # getCheckpointDir() adds a per-application subfolder; use its parent as the root.
        return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    folder = configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


#: Folders that this process has made.
_made: list[str] = []


def workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    path = f"{ensure_checkpoint_dir(spark)}/tradeflow/{label}-{uuid.uuid4().hex[:12]}"
    _made.append(path)
    return path


@contextmanager
def temporary_workspaces(spark: SparkSession) -> Iterator[None]:
    """Remove at the end the folders that ``workspace`` makes within the block; nothing may read them after it."""
    before = len(_made)
    yield
    jvm = spark.sparkContext._jvm
    while len(_made) > before:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def written(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """The same rows read from a Parquet folder that exists only within the block, so they are computed once however often they are used."""
    spark = rows.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/tradeflow/{label}-{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        rows.write.parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``"file"``, ``"folder"``, or None where there is nothing, on any storage Spark reads."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop):
        return None
    return "folder" if fs.getFileStatus(hadoop).isDirectory() else "file"


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The total size of the files that ``path`` names; it may hold wildcards."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(hadoop) or [])


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders in a folder; none if it does not exist."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(hadoop) if fs.exists(hadoop) else []
    return [f.getPath().getName() for f in found if not f.getPath().getName().startswith(("_", "."))]


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step; an error if it exists."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hadoop, False).close()
