"""SparkSession configuration and shared storage paths."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from runlore.errors import MissingInputError

SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with package defaults; ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("runlore")
    builder = builder.config(map={**SESSION_DEFAULTS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC, which all jobs in this package assume."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not is_local_mode(spark):
            raise MissingInputError(
                "Set spark.checkpoint.dir to a folder that executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="runlore-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique temporary path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/runlore_{uuid.uuid4().hex}"
