"""Session-level helpers: where jobs keep durable intermediate output."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut lineage by writing their state under this folder, and
    jobs that produce tables write them here unless given a path.  On a
    cluster it must be a shared file system (HDFS, S3, ...), which is why it
    is read from the session rather than invented here.  Only a session with a
    local master, which has a single machine, gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="kestrel-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(e.g. hdfs:///tmp/checkpoints) before running iterative jobs")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/kestrel/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the application.

    Operators that run Python inside tasks (grouped Pandas kernels) call
    this first.  The package is zipped once per application on the driver
    and registered with ``addPyFile``, which distributes it to every
    executor, including ones started later.  Threads that train models at
    the same time may all call this: the first one ships.
    """
    with _SHIPPING:
        _ship_once(spark)


def _ship_once(spark: SparkSession) -> None:
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="kestrel-pkg-"), "kestrel.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(out)
    _SHIPPED.add(app)
