"""Writing results and tables.

Result files are headerless CSV folders, as the analyses have always produced
them.  A finished result folder is never overwritten: writing to a path that
already exists raises :class:`ResultExistsError` (Spark's ``errorifexists``
mode).  Tables of reports are Parquet, partitioned by service date so that a
date filter prunes whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

# Timestamps keep microseconds and the zone offset through a CSV round trip, and texts keep
# their spaces, quotes and line breaks.  Empty text is written as "", NULL as a marker of its own.
CSV_OPTIONS: dict[str, str] = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "multiLine": "true",
    "header": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "quote": '"',
    "escape": '"',
}


class ResultExistsError(RuntimeError):
    """Raised instead of overwriting a result folder that already exists."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a finished Spark write (its ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_result(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headerless CSV result folder; refuse to overwrite an existing one.

    ``single_file`` gathers the result into one part file.  Use it only for
    results whose size is bounded (per line or per operator), never for
    per-report output.
    """
    out = df.coalesce(1) if single_file else df
    try:
        out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    except AnalysisException as exc:
        if "already exists" in str(exc).lower() or "PATH_ALREADY_EXISTS" in str(exc):
            raise ResultExistsError(f"result folder exists, not overwritten: {path}") from exc
        raise


def read_result(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a headerless CSV result folder with its known schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def write_and_reload(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write a result folder and return it read back from storage.

    The returned DataFrame's lineage starts at the written files, so using it
    later does not recompute the result.
    """
    write_result(df, path, single_file=single_file)
    return read_result(df.sparkSession, path, df.schema)


def rebalanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """``df`` rebalanced on its partition columns before a partitioned write.

    Spark's adaptive execution then gives each table partition few, evenly
    sized files: small partitions are combined and a large one is split over
    several tasks instead of landing in one.
    """
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a Parquet table, optionally partitioned (rebalanced on the partition columns)."""
    if partition_by:
        df.transform(lambda d: rebalanced(d, partition_by)).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append to a Parquet table, optionally partitioned."""
    write_table(df, path, partition_by, mode="append")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Move a finished staging folder to its final name (the commit step).

    Raises :class:`ResultExistsError` when the final folder already exists.
    """
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, final)
    if fs.exists(dst):
        raise ResultExistsError(f"result folder exists, not overwritten: {final}")
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {staged} as {final}")


def write_result_once(df: DataFrame, path: str, staging_root: str, single_file: bool = False) -> bool:
    """Write a result folder exactly once, surviving a failed earlier attempt.

    The result is written to a fresh folder under ``staging_root`` and moved to
    ``path`` only when complete, so ``path`` exists only as a finished result.
    Returns False (and writes nothing) when ``path`` already holds a result.
    """
    import uuid

    spark = df.sparkSession
    if path_exists(spark, path):
        return False
    staged = f"{staging_root.rstrip('/')}/{path.rstrip('/').rsplit('/', 1)[-1]}-{uuid.uuid4().hex[:12]}"
    write_result(df, staged, single_file=single_file)
    publish(spark, staged, path)
    return True
