"""Session construction and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: AQE re-plans joins and coalesces partitions at run
# time, splits skewed sort-merge join partitions, and ANSI mode stays on so that a
# bad cast or an overflow fails loudly instead of producing a wrong number.
# Constraint propagation is off: validation filters test some twenty columns that are
# then renamed to warehouse names, and the optimizer would derive a copy of every
# constraint for every combination of renamed columns (seconds to minutes of planning).
RECOMMENDED_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "aula", **conf: str) -> SparkSession:
    """Return a session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def tune_session(spark: SparkSession) -> None:
    """Apply the planner setting the validating loads need to a session built elsewhere."""
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written intermediate tables and job outputs.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which must name
    storage that all executors share (HDFS, S3, ABFS ...). Only a single-process session
    may leave it out; it then uses the folder of Spark's managed tables.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a writing job."""
    return f"{shared_dir(spark)}/aula-{kind}-{uuid.uuid4().hex[:12]}"


#: Folders of the intermediate tables that this process has written.
_written: list[str] = []


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back: computed once, however often
    it is used, and with a measured size that the planner can rely on. Lineage ends here, so a
    lost executor costs a reread instead of a recomputation."""
    path = new_run_dir(df.sparkSession, kind)
    _written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_stored(spark: SparkSession) -> int:
    """Remove the intermediate tables that this process has written; returns their number.

    For the end of a job whose results are written: frames that it returned may still read them.
    """
    count = len(_written)
    while _written:
        remove_own(spark, _written.pop())
    return count


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system of a path, and the path as it knows it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling step has written itself, in this run."""
    fs, hpath = file_system(spark, path)
    fs.delete(hpath, True)
