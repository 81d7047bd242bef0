"""Session helpers: a local session for scripts and tests, and run folders.

Jobs that write bundles, tables or streaming checkpoints put them under the
folder the cluster names in `spark.checkpoint.dir` (a shared file system on
a cluster). Only when that setting is absent on a local master is a private
folder created and registered, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "tabreg") -> SparkSession:
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; created privately only on a local master."""
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="tabreg-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of a job (nothing is written yet)."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make `tabreg` importable in Python workers of this session.

    On a cluster the package is expected to be installed on the executors
    (or passed with --py-files). A local session gets a zip of the package
    added with `addPyFile`, once per SparkContext.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tabreg_shipped", False):
        return
    if sc.master.startswith("local"):
        import os
        import zipfile

        import tabreg

        root = os.path.dirname(os.path.abspath(tabreg.__file__))
        folder = checkpoint_root(spark)
        if folder.startswith("file:"):
            folder = folder[len("file:"):]
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, f"tabreg-{uuid.uuid4().hex[:8]}.zip")
        with zipfile.ZipFile(path, "w") as z:
            for base, _, files in os.walk(root):
                for f in files:
                    if f.endswith(".py"):
                        full = os.path.join(base, f)
                        z.write(full, os.path.relpath(full, os.path.dirname(root)))
        sc.addPyFile(path)
    sc._tabreg_shipped = True


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (never caller paths)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)
