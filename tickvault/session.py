"""Session settings and shared scratch folders.

The transforms rely on three session settings:

* UTC as the session time zone, because every time stamp in the feeds is UTC;
* ANSI mode, so a value that cannot be cast fails the job instead of turning
  into NULL;
* duplicate JSON keys allowed in ``parse_json`` (the last one wins), because
  the feeds occasionally repeat a key inside one object.

Tables that a job writes go below ``spark.checkpoint.dir``, the shared folder
the cluster names for checkpoints.  Only when that setting is absent and the
session runs in local mode does the package create a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Raw feeds are compressed JSON text that is CPU-bound to parse, so split
    # small inputs finer than the 4 MB default open cost would; inputs larger
    # than one core's share are split by spark.sql.files.maxPartitionBytes as usual.
    "spark.sql.files.openCostInBytes": "262144",
}


# In local mode, listing a table's partition folders on the driver is far
# cheaper than a distributed listing job with one task per folder.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "100000"}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every transform of this package assumes."""
    settings = dict(SESSION_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        settings.update(LOCAL_SETTINGS)
    for key, value in settings.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="tickvault-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job's tables."""
    root = checkpoint_root(spark)
    return _join(root, f"tickvault-{name}-{uuid.uuid4().hex[:12]}")


def _join(root: str, leaf: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + leaf
    return os.path.join(root, leaf)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Stages that run Python on executors (``mapInPandas``, grouped pandas
    functions) import their functions from this package, so its source is
    zipped and distributed with ``addPyFile``.  Clusters that install the
    package on every node can skip this; it is then a no-op import check.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tickvault-pyfiles-")
    archive = os.path.join(out_dir, "tickvault.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
