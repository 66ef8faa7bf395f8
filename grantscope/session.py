"""Session settings the library relies on, and where it may cut lineage."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job here is written for: adaptive execution re-plans joins
# from measured sizes (broadcasting only what turns out small), splits skewed
# join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "grantscope",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings; `master` is left to spark-submit when None."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in `spark.checkpoint.dir`.

    Jobs that must cut lineage (long workflow chains, scans whose two passes
    must see the same rows) checkpoint there. The folder must be visible to
    every executor, so a machine-local default is never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder shared by all executors"
            )
        # In local mode every executor runs on this machine, so a fresh local
        # folder is shared by all of them.
        import tempfile

        configured = tempfile.mkdtemp(prefix="grantscope-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Pandas-backed steps run in Python workers on the executors; when the
    package is not installed there (or shipped with `--py-files`), a zip of it
    is added to the session once.
    """
    import os
    import tempfile
    import zipfile

    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    handle, archive = tempfile.mkstemp(prefix="grantscope-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)


def output_root(spark: SparkSession, job: str) -> str:
    """Default shared folder for a job's output when the caller names none.

    `spark.grantscope.output.dir` wins; otherwise a folder in Spark's warehouse,
    which the cluster shares among executors and which outlives the session.
    """
    base = spark.conf.get("spark.grantscope.output.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/grantscope_outputs"
    return f"{base}/{job}"
