"""Session-level helpers: where jobs keep their outputs and checkpoints.

Jobs that write (tables, topic folders, side outputs, stream checkpoints) place
their files under a shared folder taken from the session: ``tidemark.output.dir``
if set, else the cluster's ``spark.checkpoint.dir``. Only where neither is set,
as in local runs and tests, is a checkpoint folder under the SQL warehouse set.
Each run gets its own sub-folder, so nothing earlier is ever overwritten or removed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def _checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    try:
        d = sc.getCheckpointDir()
    except Exception:
        d = None
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)


def shared_root(spark: SparkSession) -> str:
    """Shared folder for job outputs; sets a checkpoint dir only when none is configured."""
    root = spark.conf.get("tidemark.output.dir", None)
    if root:
        return root
    d = _checkpoint_dir(spark)
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        d = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return join(shared_root(spark), "tidemark", job, uuid.uuid4().hex)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller got from ``run_dir`` and needs no more."""
    hit = _hadoop_fs(spark, path)
    if hit is not None:
        fs, p = hit
        fs.delete(p, True)


def join(base: str, *parts: str) -> str:
    """Join path parts, keeping URL-style paths intact."""
    if "://" in base or base.startswith("file:"):
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python-side file listing (tests and local runs)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def finished_runs(spark: SparkSession, root: str, name: str) -> list[str]:
    """The folders ``name=0``, ``name=1``, ... under ``root`` that a job wrote completely, one a run.

    A job writes its next run to the number after them, which replaces what a run that broke off left.
    """
    paths: list[str] = []
    while path_exists(spark, join(root, f"{name}={len(paths)}", "_SUCCESS")):
        paths.append(join(root, f"{name}={len(paths)}"))
    return paths


def _hadoop_fs(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Path) for a path, or None without a JVM gateway."""
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p
    except Exception:
        return None


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The plain absolute path where ``path`` is on a local or mounted disk, else None."""
    hit = _hadoop_fs(spark, path)
    if hit is None:
        return None
    uri = hit[0].makeQualified(hit[1]).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system Hadoop can reach (local paths otherwise)."""
    hit = _hadoop_fs(spark, path)
    if hit is None:
        return os.path.exists(local_path(path))
    fs, p = hit
    return bool(fs.exists(p))


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under a path (0 when it does not exist)."""
    hit = _hadoop_fs(spark, path)
    if hit is None:
        local = local_path(path)
        if os.path.isfile(local):
            return os.path.getsize(local)
        return sum(os.path.getsize(os.path.join(d, f)) for d, _s, fs in os.walk(local) for f in fs)
    fs, p = hit
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())
