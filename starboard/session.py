"""Where jobs keep their working tables.

Jobs that store tables, checkpoints or stream progress write below the
session's ``spark.checkpoint.dir``, the shared folder a cluster names for
lineage cuts.  Only a local session without that setting gets a fresh
temporary folder; on a cluster the setting is required, because a
machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Shared working folder of this session, set up for local sessions when missing."""
    configured = spark.conf.get(_CONF_KEY, None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {_CONF_KEY} to a folder shared by all executors before running this job"
        )
    folder = tempfile.mkdtemp(prefix="starboard-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job below the session's working folder."""
    return os.path.join(work_dir(spark), "starboard", job, uuid.uuid4().hex)
