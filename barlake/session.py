"""Session helpers: a local session for development and a shared work folder.

Jobs that need a scratch location (outputs of the table-folder runners,
lineage cuts, streaming checkpoints) place it under the folder the session
names in ``spark.checkpoint.dir``. On a cluster that folder must be shared
storage; only a local session may fall back to a fresh temporary folder.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "barlake", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with UTC time, adaptive execution and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up first if unset.

    An unset folder is replaced by a new temporary one only when Spark runs
    in local mode; a cluster session must name a shared folder itself.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="barlake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/barlake/{name}-{uuid.uuid4().hex}"
