"""CSV exports read by column name: each file by its own header, whatever its order and further columns."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Quotes inside a field are doubled; everything else between quotes is text, white space and line breaks too.
FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files that ``read_csv`` gives back as they were, but for empty texts, which become null."""
    options = {k: v for k, v in FORMAT.items() if k != "multiLine"}
    df.write.mode("overwrite").options(**options, quoteAll=True).csv(path)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The files of a folder and its subfolders, or the one file; names that begin with ``_`` or ``.`` are no data."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        raise FileNotFoundError(f"{path} does not exist")
    above = len(fs.resolvePath(root).toString())
    found, files = [], fs.listFiles(root, True)
    while files.hasNext():
        file = files.next()
        name = file.getPath().toString()
        if file.getLen() and not any(part[:1] in ("_", ".") for part in name[above:].split("/")):
            found.append(name)
    return sorted(found)


def header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The column names in the first record of a CSV file, which may be compressed; the rest isn't read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        text = lines.readLine() or ""
        while text.count('"') % 2 and (more := lines.readLine()) is not None:  # a name with a line break
            text += "\n" + more
    finally:
        stream.close()
    return tuple(next(csv.reader([text.removeprefix("\ufeff")]), ()))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns of ``schema`` from all CSV files at ``path``, found by name in any case.

    Files may differ in the order of their columns and hold others too; those with the same header
    are read together.  A file that lacks a column, or has it twice, is an error, and so is a value
    that doesn't fit its column's type.  Empty fields are null, quoted ones too; all other text comes
    back as it was.  An empty folder gives no rows.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for file in data_files(spark, path):
        groups.setdefault(header(spark, file), []).append(file)
    parts = [_read_alike(spark, names, files, schema) for names, files in groups.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _read_alike(spark: SparkSession, names: tuple[str, ...], files: list[str], schema: StructType) -> DataFrame:
    known = [name.strip().lower() for name in names]
    for field in schema:
        if known.count(field.name.lower()) != 1:
            raise ValueError(f"{files[0]} has {known.count(field.name.lower())} columns named {field.name!r}; its header is {list(names)}")
    positions = ", ".join(f"c{i} string" for i in range(len(names)))
    rows = spark.read.schema(positions).options(**FORMAT, enforceSchema=True).csv(files)
    wanted = ((F.col(f"c{known.index(f.name.lower())}"), f) for f in schema)
    return rows.select(*(F.when(text != "", text).cast(f.dataType).alias(f.name) for text, f in wanted))
