"""Session helpers: building a session, and shared folders for checkpoints and outputs.

Jobs cut long lineages with reliable checkpoints and write their reports into a
shared folder. Both live under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting (tests,
notebooks) gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "ratecraft.output.dir"


def build_session(app_name: str = "ratecraft", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs are tuned for.

    Adaptive execution stays on so joins switch to broadcast at run time when a
    side turns out small, skewed join partitions are split, and shuffle
    partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the folder the cluster configured (``spark.checkpoint.dir`` or an
    earlier ``setCheckpointDir``). A local session with none gets a fresh
    temporary folder; a cluster session with none is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratecraft-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def output_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's written output.

    Placed under ``ratecraft.output.dir`` when set, else under the shared
    checkpoint folder.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or os.path.join(checkpoint_root(spark), "output")
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def lasting_folder(spark: SparkSession, name: str, *inputs: str) -> str:
    """The folder of a job that resumes: the same in every application for the same inputs.

    Spark gives each application its own checkpoint folder, so this one lies beside
    them, under ``ratecraft.output.dir`` or ``spark.checkpoint.dir``.
    """
    root = (spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
            or os.path.join(checkpoint_root(spark), "output"))
    key = hashlib.sha256("\n".join(inputs).encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/{name}/{key}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used before a result feeds several later steps or an iterative loop, so a
    lost executor re-reads checkpoint files instead of recomputing the chain.
    """
    checkpoint_root(df.sparkSession)
    # Writing a checkpoint recomputes its input unless that input is cached,
    # so the rows are cached for the duration of the write only.
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers, once per application.

    Python UDFs of this package run in executor processes, which may not have
    it installed; the package is zipped and added with ``addPyFile``, the way
    a job ships its code to a cluster.
    """
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    submitted = spark.conf.get("spark.submit.pyFiles", "") or ""
    if "ratecraft" in submitted:
        # Submitted with the job (``--py-files``): workers already have it.
        _SHIPPED.add(app)
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="ratecraft-code-"), "ratecraft.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
