"""Session settings and the shared work folder.

Jobs that write tables (slice loads, upserts, snapshots) put them in a
folder under the session's ``spark.checkpoint.dir``, which on a cluster
names shared storage every executor can reach. The setting is read from
the session; a local session without one gets a fresh temporary folder,
a cluster session without one is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings a job session should carry: UTC clock, adaptive execution for
# runtime coalescing and skew splitting, Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidemart") -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session-level settings the jobs rely on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Local sessions without the setting get a new temporary folder (the
    setting itself cannot change on a running session, so the folder is
    handed to ``setCheckpointDir`` and remembered for the application);
    on a cluster a machine-local folder would not be visible to
    executors, so the setting is required there.
    """
    app = spark.sparkContext.applicationId
    root = spark.conf.get(CHECKPOINT_KEY, None) or _LOCAL_ROOTS.get(app)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running write jobs")
    root = tempfile.mkdtemp(prefix="tidemart-")
    spark.sparkContext.setCheckpointDir(root)
    _LOCAL_ROOTS[app] = root
    return root


_OWN_FOLDERS: set[str] = set()


def workspace(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    prepare(spark)
    path = f"{checkpoint_root(spark)}/tidemart/{job}-{uuid.uuid4().hex[:12]}"
    _OWN_FOLDERS.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``workspace`` named in this run, once nothing reads it any more."""
    if path not in _OWN_FOLDERS:
        raise ValueError("only folders made by workspace() in this run can be discarded")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _OWN_FOLDERS.remove(path)


def cut_lineage(df):
    """Materialise ``df`` to the checkpoint folder, dropping its lineage.

    Used between the steps of multi-round jobs so that a lost executor
    recomputes from the written files, not from the start of the plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (the ``--py-files`` route).

    Jobs with pandas UDFs call this; the package is zipped once per
    application and handed to ``SparkContext.addPyFile``.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    try:
        import importlib.util
        # Already importable on workers (installed, or on the worker path).
        if os.environ.get("PYSPARK_PYTHON_HAS_TIDEMART") == "1" and importlib.util.find_spec("tidemart"):
            _SHIPPED.add(app)
            return
    except ImportError:
        pass
    root = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="tidemart-pkg-"), "tidemart.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("tidemart", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(app)
