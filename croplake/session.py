"""Spark session settings and the shared working folder of a run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock semantics for zone-less local
# times, ANSI arithmetic, adaptive execution (partition coalescing, runtime
# broadcast of small sides, skew-join splitting) and dynamic partition
# overwrite so a rerun replaces only the months it writes.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "croplake", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the SQL settings the jobs depend on in an existing session."""
    for key, value in SESSION_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables and run outputs are written below it so every
    executor can read them back; a machine-local folder is never used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run below the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Used where one derived table feeds several parts of a plan (for example
    a scalar subquery and the main query): it is computed by one job and then
    read, columnar and with statistics, instead of being derived again from the
    raw tables; a lost executor recomputes from this table, not from the start.
    (A reliable RDD checkpoint would run the plan a second time to write it.)
    """
    path = new_run_dir(df.sparkSession, f"materialized-{label}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def store_by_key(df: DataFrame, key: str, buckets: int, label: str = "", table: str | None = None) -> str:
    """Write ``df`` to the warehouse as a table in ``buckets`` parts by ``key``; returns the table's name.

    With ``table``, the rows are added to that one instead. Spark groups such a table by its key, and joins it
    by the key with another of equally many parts, without a shuffle. The caller drops the table,
    which removes its files.
    """
    rows = df.repartition(buckets, key).write.bucketBy(buckets, key)
    if table:
        rows.mode("append").saveAsTable(table)
        return table
    name = f"{label.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    rows.saveAsTable(name)
    return name


TARGET_SHUFFLE_BYTES = 256 * 1024 * 1024


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under the given paths (file-system metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total


def size_shuffles(spark: SparkSession, paths: list[str], expansion: float = 4.0) -> int:
    """Start adaptive execution with enough shuffle partitions for the input.

    Adaptive execution merges small shuffle partitions but never splits large
    ones (outside skewed joins), so the initial count must fit the largest
    shuffle: about input bytes x ``expansion`` (Parquet decompressed into rows)
    / 256 MB. The setting only ever grows; small inputs keep the session value.
    """
    wanted = int(input_bytes(spark, paths) * expansion // TARGET_SHUFFLE_BYTES) + 1
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    current = spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions")
    n = max(int(current), wanted)
    spark.conf.set(key, str(n))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TARGET_SHUFFLE_BYTES // 2))
    return n
