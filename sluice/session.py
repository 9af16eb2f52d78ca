"""Session settings and shared working folders.

Jobs never create their own session: they take the caller's.  ``build_session``
is a convenience for command-line use and tests.  Folders that jobs write to
(staging tables, lineage cuts) live under the cluster-wide
``spark.checkpoint.dir``, so that they survive the loss of an executor and are
visible to every node.  Only when that setting is absent (a laptop or a test)
is a private folder created and recorded in the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: adaptive execution (runtime coalescing, skew
# splitting, broadcast conversion from measured sizes), UTC wall-clock and
# no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app: str = "sluice", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Build or fetch a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Without the setting, a local session gets a private folder, recorded for later
    calls; on a cluster that is an error, since executors could not see it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all nodes share")
        root = tempfile.mkdtemp(prefix="sluice-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    path = os.path.join(checkpoint_root(spark), "sluice", f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where a plan is read twice and must not be recomputed (for example
    keys generated from a table that is about to be appended to).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    Later reads skip columns and row groups they don't need, and a lost executor costs no recomputation.
    """
    path = os.path.join(work_dir(df.sparkSession, purpose), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Operators that run Python inside tasks (HTML parsing, fetching, archives,
    the search source) pickle references to this package's functions; the
    package is zipped and added to the context like ``--py-files`` would.
    """
    sc = spark.sparkContext
    if getattr(sc, "_sluice_shipped", False):
        return
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="sluice-pkg-"), "sluice.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    sc._sluice_shipped = True
