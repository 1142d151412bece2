"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "stockcast.output.dir"

# Layout version of stream logs, checkpoints and incremental progress markers.
# Jobs that resume from saved state keep it under this version, so a release
# that changes what the state means starts afresh instead of resuming.
STATE_VERSION = "v6"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "stockcast",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; the session time zone is pinned to UTC so that month boundaries
    of zone-less timestamps never shift; the web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def output_root(spark: SparkSession) -> str:
    """Folder under which the packaged jobs write their tables.

    ``stockcast.output.dir`` wins when set; otherwise the jobs write beneath
    the shared ``spark.checkpoint.dir``, and failing that beneath the
    session's table warehouse (``spark.sql.warehouse.dir``), the folder a
    cluster configures for managed tables.  There is no fallback to a
    temporary folder, which executors on other hosts could not see.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    shared = checkpoint_dir(spark)
    if shared:
        return shared.rstrip("/") + "/stockcast"
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse:
        return warehouse.rstrip("/") + "/stockcast"
    raise RuntimeError(
        f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder every executor can reach"
    )


def output_path(spark: SparkSession, name: str) -> str:
    """Path of one named output table."""
    return f"{output_root(spark)}/{name}"
