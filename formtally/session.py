"""Session helpers: building a local session and finding the shared folders.

Jobs never pick storage locations on their own.  Lineage cuts go to the
checkpoint folder the cluster names in ``spark.checkpoint.dir``; stored
tables go under the session's warehouse folder unless the caller names one.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import Observation, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "formtally",
                  checkpoint_dir: str | None = None,
                  warehouse_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs expect (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder already given to the
    SparkContext).  Raises if neither is set: a job must not invent a
    machine-local folder, since executors on other hosts could not read it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None and configured:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    if current is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return configured or current


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/formtally-{purpose}-{uuid.uuid4().hex}"


def warehouse_path(spark: SparkSession, database: str = "farm_reports") -> str:
    """Default folder for stored tables: a database folder under the warehouse."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/{database}"


_made: dict[str, object] = {}


def materialize(df, purpose: str = "stage", *watch):
    """Compute ``df`` once into a fresh Parquet folder under the checkpoint folder
    and return it read back.

    This cuts the lineage like ``checkpoint()`` but computes the rows a single
    time (a reliable checkpoint of an uncached plan computes them twice), and
    the result survives the loss of any executor.  With aggregate columns in
    ``watch``, their values are gathered while writing and returned too, as a
    dict by column name.  The folder goes when the process ends, or earlier
    through :func:`discard`.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    seen = Observation() if watch else None
    _made[path] = spark
    (df.observe(seen, *watch) if watch else df).write.parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    return (back, seen.get) if watch else back


def _tables_behind(df) -> set[str]:
    folders = {f.rsplit("/", 1)[0] for f in df.inputFiles()}
    return {p for p in _made if any(f.endswith(p.split(":", 1)[-1].lstrip("/")) for f in folders)}


def discard(df) -> None:
    """Remove the folders behind ``df`` that :func:`materialize` wrote in this process."""
    for path in _tables_behind(df):
        _remove(path)


def scratch_tables() -> set[str]:
    """The folders that :func:`materialize` wrote in this process and that still stand."""
    return set(_made)


def remove_scratch(tables: set[str], but_of) -> None:
    """Remove some of :func:`scratch_tables`, except those that the DataFrame ``but_of`` reads."""
    for path in (tables & _made.keys()) - _tables_behind(but_of):
        _remove(path)


def _remove(path: str) -> None:
    spark = _made.pop(path)
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(target, True)


@atexit.register
def _remove_all() -> None:
    for path in list(_made):
        try:
            _remove(path)
        except Exception:  # the JVM may have ended first; the folder is only scratch
            return
