"""The balance-of-payments export as downloaded: delimited text files with a header.

Columns are found by their header names, in any order, which may differ between files. Year columns are named by
digits, with or without ``YR`` before them; other columns that aren't known are left out. Text comes back unchanged,
line breaks, quotes and outer spaces included. An empty cell is an empty text, or no figure in a year column.
"""

from __future__ import annotations

import csv
import io
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.sources import results
from panelflow.sources.tables import BOP_META, year_columns

#: Names that the export gives to descriptive columns, in lower case, where they aren't those of the tables.
_NAMES = {"indicator": "indicator_name"}


def read_delimited(spark: SparkSession, path: str, separator: str = ",", line_end: str = "\n") -> list[DataFrame]:
    """All files of a folder as text columns, one DataFrame for each distinct header.

    Quotes inside a quoted cell are doubled. Only the first line of each file is read to find its columns."""
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(spark.read.text(path).inputFiles()):
        line = results.first_line(spark, file).removeprefix("\ufeff")
        header = next(csv.reader(io.StringIO(line), delimiter=separator), [])
        by_header.setdefault(tuple(header), []).append(file)
    # A cell is null only where it has this text, which no file can hold.
    reader = spark.read.options(
        header=True, sep=separator, lineSep=line_end, quote='"', escape='"', multiLine=True, nullValue=uuid.uuid4().hex,
        emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="FAILFAST")
    out = []
    for header, files in by_header.items():
        if header:
            places = ", ".join(f"c{i} string" for i in range(len(header)))
            out.append(reader.schema(places).csv(files).toDF(*header))
    return out


def read_bop_export(spark: SparkSession, path: str, separator: str = ",", line_end: str = "\n") -> tuple[DataFrame, dict[str, int]]:
    """The wide export with typed columns, and its year columns (name -> year), as ``read_bop_extract`` gives them.

    A figure that is no number raises an error. Year columns that a file lacks are empty there."""
    parts, years = [], {}
    for rows in read_delimited(spark, path, separator, line_end):
        own = year_columns(rows.columns)
        names = {_NAMES.get(c.lower(), c.lower()): c for c in rows.columns if c not in own}
        text = [F.coalesce(F.col(f"`{names[c]}`"), F.lit("")).alias(c) for c in BOP_META if c in names]
        figures = [F.nullif(F.col(f"`{c}`"), F.lit("")).cast("double").alias(f"yr{year}") for c, year in own.items()]
        parts.append(rows.select(*text, *figures))
        years |= {f"yr{year}": year for year in own.values()}
    if not parts:
        raise ValueError(f"no file with a header under {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), years
