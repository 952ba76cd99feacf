"""Session defaults and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or cut lineage need a
folder that every executor can reach.  That folder is the one the cluster
names in ``spark.checkpoint.dir``; it is read from the session, never assumed.
Only for a local session that names none does the library pick one, under the
session's warehouse folder, and register it as the checkpoint folder so
``DataFrame.checkpoint`` works; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(
    app_name: str = "omnibus",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults (UTC, AQE, Arrow, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_scheme_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data: ``spark.checkpoint.dir``.

    A local session that names none gets ``<spark.sql.warehouse.dir>/_omnibus_work``,
    registered as its checkpoint folder; elsewhere a missing setting raises.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            # Named in the session settings but not yet applied to the context.
            sc.setCheckpointDir(configured)
        return _strip_scheme_slash(configured)
    if not (sc.master == "local" or sc.master.startswith("local[")):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    root = _strip_scheme_slash(warehouse) + "/_omnibus_work"
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``omnibus`` importable by the Python workers that run its functions.

    The package's sources are zipped once per session and handed to Spark,
    which copies the archive to every executor, also to those that join later.
    """
    import importlib.util
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_omnibus_shipped", False):
        return
    package_dir = os.path.dirname(importlib.util.find_spec("omnibus").origin)
    folder = os.path.realpath(tempfile.mkdtemp(prefix="omnibus-"))
    archive = os.path.join(folder, f"omnibus-{uuid.uuid4().hex[:12]}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._omnibus_shipped = True
