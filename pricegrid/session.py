"""Spark session settings and the shared scratch folder used by jobs."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock (all timestamps are
# zone-less wall-clock values), adaptive execution for runtime re-planning
# (partitions sized by bytes, small sides broadcast by their measured size,
# skewed join partitions split) and dynamic partition overwrite so that an
# upsert rewrites only the months it touches.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "pricegrid",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key in ("spark.sql.session.timeZone",
                "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, DEFAULT_CONF[key])


_PRIVATE_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, stores and streaming checkpoints
    below it, so it must be on storage every executor can reach. Only a
    local-mode session without the setting gets a private folder of its own,
    made once per Spark context.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not root:
        root = _PRIVATE_ROOTS.get(id(sc))
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="pricegrid-")
        _PRIVATE_ROOTS[id(sc)] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run below the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Tasks that run Python unpickle objects of this package. It is zipped into
    a private folder of the machine that runs the Spark driver, and Spark
    copies the archive to the executors.
    """
    if spark.conf.get("pricegrid.shipped", "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="pricegrid-package-")
    spark.sparkContext.addPyFile(shutil.make_archive(
        os.path.join(target, "pricegrid"), "zip", os.path.dirname(package_dir), "pricegrid"))
    spark.conf.set("pricegrid.shipped", "true")
