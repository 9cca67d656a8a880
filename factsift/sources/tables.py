"""Tables that are replaced as a whole.

A write lands in a fresh version folder under the table root; it becomes the
current version only when one commit record is appended to ``_commits``
afterwards. Readers resolve the newest commit, so they see either the old
version or the new one, never a mix, and a job that dies half way leaves the
current version untouched. Old versions stay on storage for readers that
still hold them; removing them is an operations task for the data owner.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "seq bigint, version string, committed_at string, batch_id bigint, note string"


def commit_log(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit records of a table root, or None if nothing was committed."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).json(f"{root}/_commits")
        return log
    except AnalysisException:
        return None


def latest_commit(spark: SparkSession, root: str):
    """The newest commit record (a Row), or None."""
    log = commit_log(spark, root)
    if log is None:
        return None
    return log.orderBy(F.desc("seq")).limit(1).first()


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the current version, or None if the table has none yet."""
    last = latest_commit(spark, root)
    return None if last is None else f"{root}/{last.version}"


def begin_version(spark: SparkSession, root: str) -> str:
    """A fresh, not yet visible version folder under ``root``."""
    last = latest_commit(spark, root)
    seq = 0 if last is None else last.seq + 1
    return f"{root}/v{seq:010d}-{uuid.uuid4().hex[:12]}"


def commit_version(
    spark: SparkSession, root: str, folder: str, batch_id: int | None = None, note: str | None = None
) -> None:
    """Make a fully written version folder the current one (one appended record)."""
    version = folder.rstrip("/").rsplit("/", 1)[-1]
    seq = int(version[1:].split("-", 1)[0])
    record = spark.createDataFrame(
        [(seq, version, _dt.datetime.now(_dt.timezone.utc).isoformat(), batch_id, note)],
        COMMIT_SCHEMA,
    )
    record.coalesce(1).write.mode("append").json(f"{root}/_commits")


def commit_tables(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    batch_id: int | None = None,
    note: str | None = None,
) -> str:
    """Write each DataFrame under a new version folder, then commit it.

    Returns the new version folder. Each table is written in full before the
    commit record is appended, so the switch to the new version is atomic.
    """
    folder = begin_version(spark, root)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    commit_version(spark, root, folder, batch_id, note)
    return folder


def read_current(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame | None:
    """Read one table of the current version, or None if there is no version."""
    folder = current_version(spark, root)
    if folder is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder}/{name}")


def committed_versions(spark: SparkSession, root: str, since_note: str | None = None) -> list[str]:
    """Folders of committed versions, oldest first (for append-only tables).

    With ``since_note``, only the versions from the last commit carrying that
    note onward, for tables whose history is folded into a new base now and then.
    """
    log = commit_log(spark, root)
    if log is None:
        return []
    if since_note is not None:
        start = log.where(F.col("note") == since_note).agg(F.max("seq")).first()[0]
        log = log.where(F.col("seq") >= (start or 0))
    return [f"{root}/{r.version}" for r in log.orderBy("seq").select("version").collect()]


def read_committed(spark: SparkSession, root: str, name: str, schema: str, since_note: str | None = None) -> DataFrame:
    """The union of table ``name`` over committed versions (an append-only table)."""
    paths = [f"{v}/{name}" for v in committed_versions(spark, root, since_note)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
