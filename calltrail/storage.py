"""Where tables are read from and where jobs keep their written state.

Jobs that write (exports, archives, incremental loads, streams) need a folder every
executor can reach. On a cluster that is the shared folder named by the session's
``spark.checkpoint.dir``; on a cluster the library never falls back to a folder
local to one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as the cluster configured it.

    Only a local session (one machine, as in tests) with no folder configured gets a
    fresh temporary one, set as its checkpoint folder; a cluster session without
    ``spark.checkpoint.dir`` is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            # Set on the session after the context started: let checkpoints use it too.
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # The context appends a random subfolder; its parent is the configured one.
        return current.rstrip("/").rsplit("/", 1)[0]
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="calltrail-shared-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir to a folder all executors can reach"
    )


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
