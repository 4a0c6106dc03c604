"""Session settings the pipeline relies on.

Timestamps in the landing data are UTC wall-clock values, and calendar parts
(year, month, day) are taken in the session time zone, so jobs pin the session
to UTC. Adaptive execution is switched on so skewed join partitions (one guest
account holds a large share of the order lines) are split at run time. Landing
areas hold many small folders; few tasks list them, since each task reports to
Spark's driver. Landed rows compress to a tenth of their size or less, and a task
sorts all rows it reads, so a task reads a small part of a file.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

# Settings applied to an existing session by every job entry point.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.sql.files.maxPartitionBytes": "32m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on; returns the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "strata",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the pipeline's settings.

    ``checkpoint_dir`` must name storage every executor can reach; on a
    cluster that is the shared folder the platform configures.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or need somewhere to write intermediate tables use
    this folder. It is read from the session. Only a local-mode session with
    no setting gets a folder of its own, since there every task runs on this
    machine; on a cluster the setting is required, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by "
                               "all executors")
        root = tempfile.mkdtemp(prefix="strata-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files that no table refers to any more.

    It does so when the driver's JVM collects garbage, which may be long after a checkpoint has replaced them.
    """
    spark.sparkContext._jvm.System.gc()


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/strata-{purpose}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this process has written and that nothing refers to any more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


_intermediate: ContextVar[list[str] | None] = ContextVar("intermediate", default=None)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete at the end what :func:`stored` writes within. By then, all results must be written elsewhere."""
    folders: list[str] = []
    outer = _intermediate.set(folders)
    try:
        yield
    finally:
        _intermediate.reset(outer)
        for folder in folders:
            remove_folder(spark, folder)


def together(jobs: Sequence[Callable]) -> list:
    """Run independent jobs at the same time and return their results, in order.

    Small jobs wait mostly for Spark's planning, which this overlaps.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        return [future.result() for future in [pool.submit(copy_context().run, job) for job in jobs]]


def stored(df: DataFrame, purpose: str = "stored") -> DataFrame:
    """``df``, computed once and read back from Parquet files under the checkpoint root.

    Like a checkpoint it freezes the rows and cuts the lineage, but its files are columnar and compressed.
    They stay unless :func:`intermediate_tables` is in force.
    """
    folder = fresh_work_dir(df.sparkSession, purpose)
    folders = _intermediate.get()
    if folders is not None:
        folders.append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
