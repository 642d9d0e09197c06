"""Session helpers: the shared staging folder and staged (materialised) tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STAGE_SUBDIR = "basketlens-stage"


def shared_dir(spark: SparkSession) -> str:
    """Return the folder the cluster shares for checkpoints and staged tables.

    The folder is read from ``spark.checkpoint.dir`` (or the checkpoint folder
    already set on the SparkContext).  When neither is set and Spark runs in local
    mode, a fresh folder is created and registered as the checkpoint folder, so
    tests and single-machine runs work without configuration.  On a cluster an
    unset folder is an error: executors must write somewhere they all can read.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir and sc is None:
        return conf_dir
    if not conf_dir:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        conf_dir = tempfile.mkdtemp(prefix="basketlens-")
        if sc is None:
            spark.conf.set("spark.checkpoint.dir", conf_dir)
            return conf_dir
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def source_tag(data_dir: str) -> str:
    """Short stable tag of a data folder, so that outputs of different folders stay apart."""
    return hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Fixed output folder ``<shared>/basketlens-out/<tag of data_dir>/<name>`` for a job's saved table.

    The base can be overridden with the session setting ``basketlens.output.dir``.
    Reruns write to the same folder and replace its content.
    """
    base = spark.conf.get("basketlens.output.dir", None)
    if not base:
        base = shared_dir(spark).rstrip("/") + "/basketlens-out"
    return f"{base.rstrip('/')}/{source_tag(data_dir)}/{name}"


def saved(df: DataFrame, name: str, data_dir: str) -> DataFrame:
    """Save ``df`` as the Parquet table ``name`` in the job's output folder and return it read back."""
    path = output_dir(df.sparkSession, name, data_dir)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it read back.

    Used where a derived table is read by several passes (quantile sketches,
    fences, downstream reports): the expensive lineage runs once, the result is
    columnar and compressed, later filters are pushed into the scan, and a lost
    executor only costs a re-read of files, never a recomputation of the chain.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/{STAGE_SUBDIR}/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Staging:
    """Staged tables of one job, removed when the job is over.

    Used as a context manager around the job: ``add`` writes a table and returns it read
    back; on leaving, every table goes except those added with ``keep=True``, which the
    job's lazy result still reads.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{shared_dir(spark).rstrip('/')}/{STAGE_SUBDIR}/{name}-{uuid.uuid4().hex}"
        self._passing: list[str] = []

    def path(self, name: str, keep: bool = False) -> str:
        """Folder of the job for files that it writes itself, removed like a table."""
        path = f"{self.folder}/{name}"
        if not keep:
            self._passing.append(path)
        return path

    def add(self, df: DataFrame, name: str, keep: bool = False) -> DataFrame:
        path = self.path(name, keep)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table of this job that nothing reads any more."""
        path = f"{self.folder}/{name}"
        self._passing.remove(path)
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(where, True)

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *error) -> None:
        for path in list(self._passing):
            self.drop(path.rsplit("/", 1)[1])
