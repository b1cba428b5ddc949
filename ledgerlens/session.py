"""Session helpers: where jobs keep their intermediate and published data.

Jobs never use a machine-local temporary folder. Everything they write goes
under the shared folder the cluster names in ``spark.checkpoint.dir``;
intermediate results that iterative jobs reuse are written there once as
Parquet and read back, which cuts their lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Without ``spark.checkpoint.dir`` the jobs fall back to a folder inside the
    SQL warehouse, which a cluster keeps on shared storage as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/ledgerlens-work"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/ledgerlens/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a folder written by Spark finished: its ``_SUCCESS`` marker exists."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if it does not exist)."""
    fs, hadoop_path = _fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def single_file_glob(path: str) -> str:
    """A glob matching exactly ``path``, for stream sources that need a folder or glob."""
    return f"{path[:-1]}[{path[-1]}]"


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint but computes the plan only
    once, and the columnar copy is cheap to re-read. Values such as
    ``monotonically_increasing_id`` are fixed by the write.
    """
    spark = df.sparkSession
    target = folder or f"{new_run_dir(spark, 'stage')}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder this library wrote earlier in the same run."""
    fs, hadoop_path = _fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)
