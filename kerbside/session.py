"""Where jobs keep intermediate and output data.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which
writes to the shared folder the cluster names in ``spark.checkpoint.dir``.
Output stores default to a folder below it unless ``kerbside.store.dir`` is
set.  Only a local session with neither setting gets a fresh scratch
folder; on a cluster a missing setting is an error, because a machine-local
folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "kerbside.store.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running kerbside jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbside-ckpt-"))
    return sc.getCheckpointDir()


def store_root(spark: SparkSession) -> str:
    """Root folder of the stores written by the named jobs."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        return checkpoint_dir(spark).rstrip("/") + "/kerbside-store"
    root = tempfile.mkdtemp(prefix="kerbside-store-")
    spark.conf.set(STORE_CONF, root)
    return root


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the store root for one run of a job."""
    return f"{store_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``kerbside`` importable in Python workers.

    Pandas functions are pickled by reference to their module, so workers
    must import the package.  When it is not installed on the executors, a
    zip of its sources is added to the session once.
    """
    import os
    import zipfile

    import kerbside

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(kerbside.__file__)))
    target = os.path.join(tempfile.mkdtemp(prefix="kerbside-pkg-"), "kerbside.zip")
    with zipfile.ZipFile(target, "w") as z:
        for dirpath, _, files in os.walk(os.path.join(root, "kerbside")):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def materialize(df, name: str = "table"):
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, but the copy is columnar and
    compressed, later scans read only the columns they need, and the
    optimizer sees its real size.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/kerbside-{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
