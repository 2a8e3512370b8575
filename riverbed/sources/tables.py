"""Named Parquet tables under a data folder, and predicate scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import work_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def stage(df: DataFrame) -> DataFrame:
    """Materialise a frame that several branches of one plan read, so the work behind it
    (document parsing) runs once.

    A reliable checkpoint under the session's checkpoint folder: the lineage is cut, and
    a lost executor does not force the work to be redone.  Partitions and their order
    are kept.
    """
    from riverbed.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Settings while a frame is staged: shuffle files go as soon as the table is written.
_WHILE_STAGING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
#: Folders that this process has staged tables in, by their unique names.
_STAGED: dict[str, str] = {}


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet under the shared work folder and read it back.

    Later steps read only the columns they need, and a lost executor costs no earlier
    work.  Values that depend on how tasks ran, such as row ids, are fixed from here on.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    before = {key: spark.conf.get(key, None) for key in _WHILE_STAGING}
    try:
        for key, value in _WHILE_STAGING.items():
            spark.conf.set(key, value)
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    _STAGED[path.rpartition("/")[2]] = path
    return spark.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete the folder of a table that ``staged`` made in this process; nothing reads it any more."""
    spark = table.sparkSession
    for name in {file.split("/")[-2] for file in table.inputFiles()} & _STAGED.keys():
        path = spark._jvm.org.apache.hadoop.fs.Path(_STAGED.pop(name))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def scan(df: DataFrame, where: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """Apply an optional SQL predicate taken from configuration, then an optional column list.

    The predicate is parsed by Spark (``F.expr``), so it reaches the Parquet scan as a
    pushed filter; the projection prunes the columns read.
    """
    if where is not None and where.strip():
        df = df.where(F.expr(where))
    if columns:
        df = df.select(*columns)
    return df


def split_column_list(text: str | None) -> list[str] | None:
    """A comma-separated column list, names trimmed; None when the list is empty or null."""
    if text is None:
        return None
    names = [n.strip() for n in text.split(",") if n.strip()]
    return names or None
