"""SparkSession setup with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that Spark reads only when the session starts.
STARTUP_SETTINGS = {
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches run the same plans many times; keep their compiled code in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no per-session JARs, and isolated class loaders make every executor recompile the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Settings that apply unless the cluster, the launcher or the caller overrides them.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so wide projections run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The streams never evict keys, so their state must be able to grow beyond executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session in which ``settings`` override the module defaults; ``master`` defaults to the launcher's."""
    builder = SparkSession.builder.appName("partledger").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``DEFAULT_SETTINGS`` to an existing session, such as a notebook's, keeping any values already set."""
    defaults = dict(DEFAULT_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # A stream keeps one state store per shuffle partition, and the default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
