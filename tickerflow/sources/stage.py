"""Stage tables in the cluster's shared checkpoint folder.

Jobs cut long lineages by writing a table (or ``DataFrame.checkpoint``) into
the folder named by ``spark.checkpoint.dir``, so a lost executor never forces
a recompute from the raw feed.  The folder is read from the session; only a
single-machine session without one gets a temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickerflow.sources.csv_files import read_csv, write_csv

SUCCESS_MARKER = "_SUCCESS"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    A single-machine session (``local`` master) that names none gets a fresh
    temporary folder; on a cluster an unset folder is an error, since a
    machine-local path would not be visible to the executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; tickerflow writes stage tables there")
        folder = tempfile.mkdtemp(prefix="tickerflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable with the session's shared folder."""
    return shared_folder(spark)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    fs, p = _hadoop_fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()] if fs.exists(p) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """A stage table is complete once its writer committed the success marker."""
    return path_exists(spark, path.rstrip("/") + "/" + SUCCESS_MARKER)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the same run made; never call it with a path from outside."""
    fs, p = _hadoop_fs(spark, path)
    fs.delete(p, True)


def run_folder(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for one job's tables under the shared folder.

    With a ``key`` the folder is stable, so a re-run finds (and may resume
    from) earlier output; without one it is fresh for every call.
    """
    leaf = key if key is not None else uuid.uuid4().hex
    return os.path.join(shared_folder(spark), "tickerflow", job, leaf)


def fingerprint(*parts: object) -> str:
    """Short stable digest of job inputs and parameters, for resumable run folders."""
    h = hashlib.sha256()
    for part in parts:
        h.update(repr(part).encode("utf-8"))
        h.update(b"\x00")
    return h.hexdigest()[:16]


def input_fingerprint(spark: SparkSession, paths: list[str], *params: object) -> str:
    """Digest of input files (name, size, modification time) plus parameters."""
    entries = []
    for path in paths:
        fs, p = _hadoop_fs(spark, path)
        if not fs.exists(p):
            entries.append((path, None))
            continue
        files = fs.listFiles(p, True)  # also those in the folders of a partitioned table
        while files.hasNext():
            st = files.next()
            entries.append((str(st.getPath()), st.getLen(), st.getModificationTime()))
    return fingerprint(sorted(entries, key=repr), *params)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back.

    Downstream work then starts from stored files: its lineage is one scan.
    """
    write_table(df, path)
    return spark.read.parquet(path)


def write_stage(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite a stage table as Parquet (default) or as headed CSV, as older stages exchange it."""
    if fmt == "csv":
        write_csv(df, path)
    elif fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    else:
        raise ValueError(f"unknown stage format {fmt!r}")


def read_stage(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a stage table with a declared schema; headed CSV columns are matched by name.

    A missing table is an error, as a stage cannot run without its input.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"stage table {path} does not exist")
    if fmt == "csv":
        return read_csv(spark, path, schema)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unknown stage format {fmt!r}")
