"""Session and working-folder helpers.

Jobs that write (loads, merges, compaction, streams) put their output and
checkpoints under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so a lost executor never takes state
with it.  A local session without the setting gets a fresh temporary folder;
a cluster session without it is refused, because a machine-local folder would
not survive the loss of that machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[8]", app: str = "barsmith", **conf: str) -> SparkSession:
    """A session tuned for daily-bar workloads (used by tests and the CLI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up on a local session when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="barsmith-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def counted_checkpoint(rows: DataFrame) -> tuple[DataFrame, int]:
    """The rows, checkpointed, and their number, which is observed during that write instead of by another pass."""
    checkpoint_root(rows.sparkSession)
    seen = Observation()
    kept = rows.observe(seen, F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    return kept, seen.get["n"]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name for one run's tables, under the checkpoint root; writers create it."""
    root = checkpoint_root(spark)
    return f"{root}/barsmith-runs/{label}-{uuid.uuid4().hex[:12]}"
