"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "factsift") -> SparkSession:
    """A local session with the settings this library expects (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Jobs that must materialise tables (indexes, records, stream state) put them
    here so that every executor of a cluster can reach them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs, under the work root."""
    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/factsift/{job}/{digest}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over every core before heavy per-row work.

    A few large input splits (a small file with few row groups) would leave
    most cores idle while regexes run over long texts. Inputs that already
    have at least as many partitions as the cluster has cores (any large
    input) are returned unchanged, so no text is shuffled at scale. Use it on
    scans followed by narrow steps: counting the partitions of an input that
    contains a shuffle would run that shuffle ahead of the real job.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


#: Rows that are sent to every task at most.
BROADCAST_ROWS = 100_000


def join_hint(df: DataFrame, most: int = BROADCAST_ROWS) -> str:
    """How to join a written table: sent to every task if it has at most ``most`` rows, else by sorted keys.

    Left alone, Spark goes by the size of the files. Repeated values make these many times
    smaller than their rows are in memory.
    """
    return "broadcast" if df.count() <= most else "merge"


def sized(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for the next join by its number of rows (see ``join_hint``)."""
    return df.hint(join_hint(df, most))


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the work root and read it back.

    This cuts the lineage (a lost executor costs no earlier stage) and gives
    Catalyst the table's real size, so it broadcasts small tables and no others.
    """
    path = f"{work_root(df.sparkSession)}/factsift/settled/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def matched(df: DataFrame, most: int) -> DataFrame:
    """``df``, which has ``most`` rows at most, ready to be joined by key.

    If these are few they are sent to every task, and nothing is written or shuffled for the
    join. More are written, so that the join can be split where a key has very many rows.
    """
    return F.broadcast(df) if most <= BROADCAST_ROWS else sized(settle(df))
