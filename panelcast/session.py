"""Session settings and the shared working folder.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``. On a cluster this must be a shared file system; the
library never invents a machine-local folder there. Only a local-mode session
without the setting gets a fresh temporary folder, which is how tests run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.master(master).appName("panelcast")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update({k: str(v) for k, v in extra.items()})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a temporary one only in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    current = sc._jsc.sc().getCheckpointDir()
    if path:
        if not current.isDefined():
            sc.setCheckpointDir(path)
        return path
    if current.isDefined():
        return current.get()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-ckpt-"))
    return sc._jsc.sc().getCheckpointDir().get()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run of one job."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df, name: str):
    """Write ``df`` as Parquet to a fresh folder under the checkpoint folder and return a frame reading it.

    Unlike ``cut_lineage`` the rows are compressed, and later steps read only the columns they need.
    """
    path = os.path.join(work_path(df.sparkSession, name), "rows")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash of the files under ``path`` (names, sizes, modification times)."""
    import hashlib

    p, fs = _hadoop_path(spark, path)
    it = fs.listFiles(p, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it doesn't exist."""
    p, fs = _hadoop_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()] if fs.exists(p) else []


def materialized(spark: SparkSession, name: str, source: str, build, version: str = "1"):
    """A derived table written once under the checkpoint folder and read back.

    The table's folder is named after ``name`` and a fingerprint of the files
    under ``source``, so a changed input gets a new table. It is written to a
    fresh folder and renamed into place, so a reader never sees a partial
    table; if two writers race, the first rename wins and both read it.
    """
    base = checkpoint_dir(spark)
    target = os.path.join(base, "tables", f"{name}-v{version}-{input_fingerprint(spark, source)}")
    if not path_exists(spark, os.path.join(target, "_SUCCESS")):
        staging = f"{target}.staging-{uuid.uuid4().hex[:8]}"
        build().write.mode("overwrite").parquet(staging)
        src, fs = _hadoop_path(spark, staging)
        dst, _ = _hadoop_path(spark, target)
        if not fs.rename(src, dst) and not path_exists(spark, os.path.join(target, "_SUCCESS")):
            raise RuntimeError(f"could not publish derived table {target}")
    return spark.read.parquet(target)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return a frame reading it.

    Used before steps that read a frame several times (prefix carries read
    their input once for block totals and once for the rows), so the
    upstream plan runs once and a lost executor does not replay it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
