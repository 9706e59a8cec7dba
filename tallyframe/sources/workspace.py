"""Where jobs put the tables and folders they create.

On a cluster this must be shared storage that every executor and a restarted
driver can see. It is taken from the session: the setting
``spark.tallyframe.workDir`` if present, else the checkpoint folder the
cluster names in ``spark.checkpoint.dir``, else the SQL warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_SETTING = "spark.tallyframe.workDir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs, from the session's settings."""
    configured = spark.conf.get(WORK_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job."""
    return f"{work_dir(spark)}/tallyframe/{name}-{uuid.uuid4().hex[:12]}"
