"""Session helpers: a sensible local/cluster session and the checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "lamina", master: str | None = None,
                  shuffle_partitions: int | None = None, local_memory: str | None = "8g") -> SparkSession:
    """Return a session configured for these jobs.

    Adaptive execution stays on so that joins against small per-case tables
    become broadcast joins at run time and a giant case is split by the skew
    handling.  On a cluster leave ``master`` unset and let the launcher decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master and master.startswith("local") and local_memory:
        # a local session runs every task inside the driver process
        builder = builder.config("spark.driver.memory", local_memory)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for checkpoints and job state, shared by all executors.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh folder of its own (a local session has
    one machine, so a local folder is shared by all its executors).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf = tempfile.mkdtemp(prefix="lamina-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


class Scratch:
    """The intermediate tables of one run of a job, in one new folder below the
    session's checkpoint folder (shared by the cluster).

    ``save`` cuts the lineage: the table is written once and read back, so a
    lost executor never costs more than what follows it, and the planner knows
    its size.  ``drop`` removes a table that no later step reads; whatever is
    left goes when the driver process ends, since the caller's lazy result may
    still read it until then.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_path(spark, name)
        self._made: set[str] = set()

    def _file_system(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def folder(self, name: str) -> str:
        """A new folder for files that tasks write themselves."""
        path = f"{self.root}/{name}"
        fs, p = self._file_system(path)
        fs.mkdirs(p)
        fs.deleteOnExit(p)
        self._made.add(name)
        return path

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        fs, p = self._file_system(path)
        fs.deleteOnExit(p)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self._made:
                fs, p = self._file_system(f"{self.root}/{name}")
                fs.delete(p, True)
                self._made.discard(name)


def checkpointed(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage of ``df``: store it as a Parquet table in a new folder
    below the session's checkpoint folder and read it back."""
    return Scratch(df.sparkSession, name).save(df, "table")
