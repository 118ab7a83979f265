"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the folder the cluster
names in ``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
private temporary folder, so nothing on a cluster ever lands on a machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.chartline.output.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "chartline") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="chartline-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder for tables and reports the jobs write: ``spark.chartline.output.dir`` or
    a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured
    base = ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/chartline-output"


def reports_dir(spark: SparkSession) -> str:
    """The stable report folder: one Markdown file per report kind and encounter, replaced
    when a later run writes the same kind and encounter."""
    return f"{output_root(spark).rstrip('/')}/encounter_reports"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job; jobs never reuse or delete another run's folder."""
    return f"{output_root(spark).rstrip('/')}/{job}/run-{uuid.uuid4().hex[:12]}"


def path_join(*parts: str) -> str:
    """Join path parts with single slashes."""
    return "/".join(p.rstrip("/") for p in parts if p)


__all__ = [
    "local_session",
    "ensure_checkpoint_dir",
    "output_root",
    "new_run_dir",
    "path_join",
]
