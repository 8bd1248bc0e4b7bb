"""Session helpers: the shared checkpoint folder and a builder for command-line runs and tests."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Folders of the tables that cut_lineage wrote in this process, by the DataFrame that reads each.
_staged: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder and make sure RDD checkpoints go there.

    The folder is read from ``spark.checkpoint.dir`` (or an RDD checkpoint folder already set). A
    job that must cut lineage or stage output needs it. On a cluster, running without one is an
    error rather than a silent fall back to one machine's disk; in local mode, where that disk is
    the only one, a fresh temporary folder is used.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
        # In local mode the driver's disk is the only disk, so a fresh folder there is shared.
        root = tempfile.mkdtemp(prefix="earnwise-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() if not sc.getConf().get(CHECKPOINT_CONF, None) else root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's staged output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/earnwise-{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, purpose: str = "table"):
    """Write ``df`` as a Parquet table under the shared checkpoint folder and return it read back.

    One job computes and writes the rows (an RDD checkpoint would compute them twice); later
    actions read the compact columnar copy, and a lost executor costs a re-read, not a recompute.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    df.write.parquet(path)
    staged = spark.read.parquet(path)
    _staged[staged] = path
    return staged


def release(df) -> None:
    """Delete the table behind a DataFrame that ``cut_lineage`` returned, once nothing reads it any more."""
    if path := _staged.pop(df, None):
        spark = df.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    app_name: str = "earnwise",
    driver_memory: str | None = None,
) -> SparkSession:
    """Build or fetch a session with the settings these jobs rely on.

    Adaptive execution re-plans joins and coalesces partitions from runtime sizes, and splits
    skewed join partitions; times are UTC. ``checkpoint_dir`` is only applied when the cluster
    names none.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        b = b.config(CHECKPOINT_CONF, checkpoint_dir)
    if driver_memory:
        # Only takes effect when this call starts the JVM (local mode: the driver runs the tasks).
        b = b.config("spark.driver.memory", driver_memory)
    spark = b.getOrCreate()
    sc = spark.sparkContext
    if checkpoint_dir and not sc.getConf().get(CHECKPOINT_CONF, None) and not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return spark


# Rows for each partition of cached training data: few while the data are small, and never more than a task
# can hold (about 256 MB of assembled rows).
SMALL_TRAINING_PARTITION, LARGE_TRAINING_PARTITION = 25_000, 1_000_000
# Partitions that mid-sized data are dealt over, until each is large.
TRAINING_PARTITIONS = 24


def training_partitions(rows: int) -> int:
    """Partitions for cached model input, by the number of rows alone.

    Tree learners run a few jobs per tree level, and in each of them every partition sends its statistics of all
    nodes and a report to the driver. So the number stays small until partitions are large. The number of cores
    plays no part, so a model comes out the same on any cluster.
    """
    return max(1, min(-(-rows // SMALL_TRAINING_PARTITION), TRAINING_PARTITIONS), -(-rows // LARGE_TRAINING_PARTITION))
