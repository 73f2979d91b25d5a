"""Session helpers: building a session, shared work folders and table loading.

Every job writes its intermediate and final tables below one shared root so
that a lost executor never loses state that lives on a single machine. The root
is the folder the cluster names in ``spark.checkpoint.dir``; when a session has
none (a laptop or a test), a folder beside the SQL warehouse is used and set as
the checkpoint folder, so ``DataFrame.checkpoint()`` works too.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job in this library. AQE re-plans joins and
# coalesces shuffle partitions at run time; skew-join splitting handles the
# hot device that carries a large share of all readings.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def scale_conf(total_cores: int, scan_split_mb: int = 256, target_partition_mb: int = 128) -> dict[str, str]:
    """Settings for a large cluster with ``total_cores`` executor cores.

    Shuffles start with three partitions per core and AQE coalesces them to
    about ``target_partition_mb`` each, so partitions fit in executor memory
    whatever the input size; scans split files into ``scan_split_mb`` pieces;
    a partition several times larger than the median is split as skewed.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(1, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": f"{scan_split_mb}m",
        # Streams that remember every record keep that state on disk, not in the heap.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{2 * target_partition_mb}m",
    }


def build_session(
    master: str | None = None,
    app_name: str = "tidewater",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or return a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_scheme_file(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. Only when it is unset is a
    folder beside the SQL warehouse chosen and registered as the checkpoint
    folder of the context.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = posixpath.join(_strip_scheme_file(warehouse).rstrip("/"), "_checkpoints")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return posixpath.join(checkpoint_root(spark), "runs", job, uuid.uuid4().hex)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(posixpath.join(data_dir.rstrip("/"), f"{name}.parquet"))
