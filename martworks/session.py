"""Where the lake lives: a folder under the cluster's shared checkpoint directory.

Jobs write to the lake folder named by the Spark setting
``martworks.lake.root`` when it is set; otherwise to one lasting folder under
the session's checkpoint directory (``spark.checkpoint.dir``), which on a
cluster is shared storage every executor can reach. So each run replaces what
the one before published. Only a local-mode session without either setting
falls back to a temporary folder on this machine, one for the session.
"""

from __future__ import annotations

import tempfile
from functools import cache

from pyspark.sql import SparkSession

LAKE_ROOT_SETTING = "martworks.lake.root"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint directory, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


@cache
def _local_folder(application: str) -> str:
    return tempfile.mkdtemp(prefix=f"{application}-")


def lake_root(spark: SparkSession) -> str:
    configured = spark.conf.get(LAKE_ROOT_SETTING, None)
    if configured:
        return configured
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError(f"set {LAKE_ROOT_SETTING} or spark.checkpoint.dir to a shared folder for the lake")
        base = _local_folder(spark.sparkContext.applicationId)
    return f"{base.rstrip('/')}/martworks-lake"
