"""Reading the input tables of a table folder, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, ``{root}/{name}.parquet``, read with its declared schema
    so types never depend on inference."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if name in schemas.INPUTS:
        return spark.read.schema(schemas.schema(name)).parquet(path)
    return spark.read.parquet(path)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the session's checkpoint directory. When none is set and Spark runs
    in local mode, a private folder is made and set; on a cluster a shared
    ``spark.checkpoint.dir`` must be configured, since a machine-local folder
    would not be visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="rankwright-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = sc.getCheckpointDir()
    return current


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared work folder and read it from there.

    For results that later steps read more than once (an aggregate joined
    back to its own input): the expensive work above, such as HTML
    extraction, then runs once, and the lineage is cut, so a lost executor
    recomputes nothing before this point.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused output folder below the work folder."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))

