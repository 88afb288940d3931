"""Where jobs write their side tables, exports and streaming checkpoints.

Jobs that must write (quarantine side tables, JSON exports, counter batches,
stream checkpoints) put their output under the folder named by the session's
``spark.checkpoint.dir``. On a cluster that setting must name a shared,
fault-tolerant file system so that a lost executor or a restarted driver finds
the same files again. Each run takes a fresh sub-folder, so runs never clobber
each other and nothing is ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_ROOT_NAME = "tally-work"


def work_root(spark: SparkSession) -> str:
    """Folder for job output, taken from ``spark.checkpoint.dir``.

    When the setting is absent, the context's checkpoint folder is used if one
    was set; otherwise a local session gets a fresh temporary folder (made the
    context's checkpoint folder, so later calls agree) and a cluster session
    raises, since a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        if not root:
            raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder") from None
        return root.rstrip("/") + "/" + _ROOT_NAME
    root = root or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ABFS, ...) so job output survives executor loss"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tally-"))
        root = context.getCheckpointDir()
    elif context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/") + "/" + _ROOT_NAME


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder path no other run uses: ``<root>/<job>/<uuid>``."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def new_name(prefix: str) -> str:
    """A catalog-safe unique identifier such as ``prefix_3f2a...``."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared work root and
    return it read back.

    Cuts lineage like ``DataFrame.checkpoint`` (a lost executor recomputes
    nothing before this point) but computes ``df`` once and stores it
    columnar, so later reads prune columns and push filters.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
