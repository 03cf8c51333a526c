"""Materialised tables in the shared folder the cluster names.

Intermediate and result tables are written under ``spark.checkpoint.dir`` (a
folder every executor can reach).  A table is keyed by a fingerprint of its
inputs and of the code version, so a rerun over unchanged inputs reads the
stored table instead of rebuilding it, and a change of input builds a new one.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


@cache
def code_version() -> str:
    """Hash of the package's source, so that tables stored by other code are not read."""
    files = sorted(Path(__file__).parents[1].rglob("*.py"))
    return hashlib.sha256(b"".join(f.read_bytes() for f in files)).hexdigest()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be configured.  Only a local session without one gets
    a fresh folder of its own, as in tests."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="silicast-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def _input_signature(spark: SparkSession, paths: list[str]) -> list:
    """Path, size and modification time of every file under the inputs."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            sig.append([p, None])
            continue
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            sig.append([str(st.getPath()), st.getLen(), st.getModificationTime()])
    return sorted(sig, key=str)


def fingerprint(spark: SparkSession, inputs: list[str], params: dict) -> str:
    payload = json.dumps({"v": code_version(), "in": _input_signature(spark, inputs), "p": params},
                         sort_keys=True, default=str)
    return hashlib.sha256(payload.encode()).hexdigest()[:16]


def input_id(spark: SparkSession, data_dir: str, table: str = "readings") -> str:
    """Short name of a table's present content, whatever the code."""
    signature = _input_signature(spark, [f"{data_dir.rstrip('/')}/{table}.parquet"])
    return hashlib.sha256(json.dumps(signature, default=str).encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, p: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(p)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def namespace(spark: SparkSession) -> str:
    """Folder of the store inside the shared folder; ``spark.silicast.store``
    lets separate runs (for example timed runs) keep separate stores."""
    return spark.conf.get("spark.silicast.store", "silicast-store")


def table_path(spark: SparkSession, name: str, key: str) -> str:
    return f"{shared_dir(spark)}/{namespace(spark)}/{name}/{key}"


def stored(spark: SparkSession, name: str, key: str, build: Callable[[], DataFrame],
           partition_by: list[str] | None = None) -> tuple[DataFrame, bool]:
    """Read the table ``name`` stored under ``key`` or build, write and read it.

    Returns the table and whether it was read from the store.  The ``_SUCCESS``
    marker decides whether a stored copy is complete."""
    p = table_path(spark, name, key)
    if path_exists(spark, f"{p}/_SUCCESS"):
        return spark.read.parquet(p), True
    w = build().write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(p)
    return spark.read.parquet(p), False
