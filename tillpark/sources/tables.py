"""Processed-layer storage: Parquet tables, versioned tables and catalog names."""

from __future__ import annotations

import json
import re
import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROCESSED_TABLES = ("transactions", "items", "products", "daily")
VERSION_COLUMN = "version"


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as an unpartitioned Parquet table, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make the Parquet table at ``path`` queryable as ``name`` in this session."""
    table = spark.read.parquet(path)
    table.createOrReplaceTempView(name)
    return spark.table(name)


def register_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Register each ``name -> path`` and report the rows a query over each name sees."""
    counts = None
    for name, path in paths.items():
        register_table(spark, name, path)
        one = spark.table(name).agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("tabla"), "filas")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


_LOG_SCHEMA = "part string, path string, table_schema string"
PART_COLUMN = "_part"
_NO_PART = "__HIVE_DEFAULT_PARTITION__"


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(_log_path(root))
    except AnalysisException:
        return None


_VERSION_FOLDER = re.compile(rf"/{VERSION_COLUMN}=(\d+)/")


def _latest(spark: SparkSession, root: str) -> int:
    """Number of the newest version, found from the log's folder names alone; 0 without any."""
    log = _log(spark, root)
    files = [] if log is None else log.inputFiles()
    return max((int(m.group(1)) for f in files if (m := _VERSION_FOLDER.search(f))), default=0)


def _entries(spark: SparkSession, root: str, version: int | None = None) -> list:
    """Log rows of one version, by default the current one: one per stored partition."""
    version = _latest(spark, root) if version is None else version
    if not version:
        return []
    rows = spark.read.parquet(f"{_log_path(root)}/{VERSION_COLUMN}={version}").collect()
    return [{VERSION_COLUMN: version, **r.asDict()} for r in rows]


def current_version(spark: SparkSession, root: str) -> int | None:
    """Number of the last committed version of the table at ``root``, or None."""
    entries = _entries(spark, root)
    return entries[0][VERSION_COLUMN] if entries else None


def read_current(spark: SparkSession, root: str, parts=None, version: int | None = None) -> DataFrame:
    """The current version of a versioned table (or an earlier ``version``), or only its ``parts``.

    Only the folders of the requested partitions are listed and read.
    """
    entries = _entries(spark, root, version)
    if not entries:
        raise FileNotFoundError(f"no version of a table under {root}")
    wanted = None if parts is None else {_NO_PART if p is None else p for p in parts}
    paths = [e["path"] for e in entries if e["path"] and (wanted is None or e["part"] in wanted)]
    if not paths:
        return spark.createDataFrame([], T.StructType.fromJson(json.loads(entries[0]["table_schema"])))
    return spark.read.parquet(*paths)


def write_version(df: DataFrame, root: str, part: Column, touched=None, base: int | None = None) -> int:
    """Write the next version of the table at ``root``, partitioned by ``part``.

    ``df`` holds the new rows of the ``touched`` partitions (all partitions when
    ``touched`` is None).  Partitions outside ``touched`` carry over from the
    current version, or from version ``base`` (0: from none), by reference, so a
    merge rewrites only what it touched.
    The new version becomes visible when its folder in the version log is written;
    an interrupted write is never seen and nothing is deleted.  When another merge
    has committed the same version meanwhile, this one fails and leaves the table as it is.
    """
    spark = df.sparkSession
    previous = _entries(spark, root, base)
    if base is None:
        version = max((e[VERSION_COLUMN] for e in previous), default=0) + 1
    else:
        version = _latest(spark, root) + 1
    folder = f"{root.rstrip('/')}/v{version:06d}-{uuid.uuid4().hex}"
    df.withColumn(PART_COLUMN, part).write.mode("errorifexists").partitionBy(PART_COLUMN).parquet(folder)
    schema = df.schema.json()
    written = {}
    try:
        files = spark.read.parquet(folder).inputFiles()
    except AnalysisException:
        files = []  # no rows, so no partition folders
    for path in files:
        directory = path.rsplit("/", 1)[0]
        written[unquote(directory.rsplit(f"{PART_COLUMN}=", 1)[1])] = directory
    rewritten = None if touched is None else {_NO_PART if p is None else p for p in touched}
    rows = [(key, path, schema) for key, path in written.items()]
    rows += [
        (e["part"], e["path"], schema)
        for e in previous
        if e["path"] and rewritten is not None and e["part"] not in rewritten and e["part"] not in written
    ]
    if not rows:
        rows = [(None, None, schema)]
    log_rows = spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1)
    log_rows.write.mode("errorifexists").parquet(f"{_log_path(root)}/{VERSION_COLUMN}={version}")
    return version
