"""Session settings and the shared working folder.

Jobs that write (warehouse loads, streams, models) put their files under the
folder the cluster names in ``spark.checkpoint.dir``: that folder is shared by
every executor and survives the loss of any one machine.  The library never
invents a machine-local folder; a caller that runs without a cluster setting
(a test, a laptop) sets one first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale.  AQE re-plans joins and coalesces
# small shuffle partitions at run time and splits skewed partitions; the one bulk
# back-fill report date in the case feed is exactly such a skewed key.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        try:
            found = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            found = None
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for warehouse and stream state"
        )
    return str(found).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/epiload/{purpose}-{uuid.uuid4().hex[:12]}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable recommendations to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            pass
