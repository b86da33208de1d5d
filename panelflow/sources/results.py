"""The partitioned result table of the regional accounts.

Rows are partitioned by version, year and sheet. Writes use dynamic partition overwrite:
writing a run replaces exactly the partitions present in the written rows and leaves all
other runs untouched, so reruns never duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("ord", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)
RESULT_PARTITIONS = ("version", "year", "sheet")


def write_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str] = RESULT_PARTITIONS, one_file_each: bool = True
) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    With ``one_file_each`` the rows are first clustered by the partition columns, so each
    partition is written by one task as one file instead of one file per task; meant for
    tables whose partitions are small, such as the regional sheets.
    """
    if one_file_each:
        df = df.repartition(*partition_cols)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written table."""
    files, p = _file_system(spark, path)
    return files.exists(p)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    files, p = _file_system(spark, folder)
    return [entry.getPath().getName() for entry in files.listStatus(p)] if files.exists(p) else []


def write_text(spark: SparkSession, draft: str, path: str, text: str) -> None:
    """Write a small file that appears whole under ``path``, where no file may be yet; ``draft`` is its name until then."""
    files, p = _file_system(spark, draft)
    stream = files.create(p, False)
    stream.write(text.encode())
    stream.close()
    target = _file_system(spark, path)[1]
    if files.exists(target) or not files.rename(p, target):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    files, p = _file_system(spark, path)
    stream = files.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file in UTF-8, without its end."""
    files, p = _file_system(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(files.open(p), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or table that the calling run wrote itself."""
    files, p = _file_system(spark, path)
    files.delete(p, True)


def read_results(spark: SparkSession, path: str, schema: T.StructType = RESULT_SCHEMA) -> DataFrame:
    """Read the table back with its declared schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
