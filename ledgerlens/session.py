"""Session settings and shared storage locations.

Jobs that write tables or cut lineage need a folder every executor can reach.
They take it from the session: ``spark.checkpoint.dir`` when the cluster names one,
else the SQL warehouse directory. Nothing here falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the reports are designed around:
# * adaptive execution re-plans joins (broadcasting a side only once its measured size is
#   under the threshold), coalesces small shuffle partitions and splits skewed join
#   partitions (one customer holds about a tenth of the sales fact);
# * shuffles start with many partitions and are coalesced to ~256 MB each, so the same
#   code sizes itself from a laptop to a large cluster; scans split files at 256 MB;
# * parquet filter pushdown keeps date ranges at the scan; dates are taken in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024, minimum: int = 8) -> int:
    """Initial shuffle partition count for an input of ``input_bytes``: about one partition
    per ``partition_bytes``, so no task starts with more than it can hold in memory;
    adaptive execution then coalesces the small ones. 100 TB gives about 400,000."""
    return max(minimum, -(-input_bytes // partition_bytes))


def build_session(master: str | None = None, app_name: str = "ledgerlens", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings (overridable by ``conf``).

    Set ``spark.sql.shuffle.partitions`` from ``shuffle_partitions_for`` of the largest
    input for large runs; the default suits inputs up to a few tens of gigabytes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs, the same in every session with the same
    settings: the configured ``spark.checkpoint.dir``, else the warehouse directory.

    The folder Spark itself checkpoints to is not used, since each session gets a new one.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    return (named or _warehouse(spark)).rstrip("/")


def _warehouse(spark: SparkSession) -> str:
    """The warehouse directory; an error on a cluster where it is a folder of one machine."""
    folder = spark.conf.get("spark.sql.warehouse.dir")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    scheme = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getScheme()
    if scheme == "file" and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; {folder} is a local one")
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable, shared folder to write to.

    A folder the cluster already names is used as is; otherwise one is placed under the
    warehouse directory.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    target = named or f"{_warehouse(spark).rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Stable output folder of a named job under the shared folder.

    With ``source`` (the input location) the folder is keyed by it, so reruns over the
    same input reuse one table and different inputs never merge into each other.
    """
    root = f"{shared_dir(spark)}/ledgerlens/{job}"
    if source is None:
        return root
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{root}/{key}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job under the shared folder."""
    return f"{job_dir(spark, job)}/run-{uuid.uuid4().hex[:12]}"
