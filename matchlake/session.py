"""Spark session and shared scratch space.

Intermediate tables and warehouses built on the fly live under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``).  A local folder is
created only when the session has none, as in tests on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def get_session(app: str = "matchlake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    for k, v in {**defaults, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local folder if none is configured and Spark runs on one machine."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
        if not conf_dir and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(conf_dir or tempfile.mkdtemp(prefix="matchlake-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def scratch_path(spark: SparkSession, tag: str) -> str:
    """A new, unused path under the scratch root."""
    return f"{scratch_root(spark)}/matchlake/{tag}-{uuid.uuid4().hex[:12]}"
