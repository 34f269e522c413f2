"""CSV exports read as text; the readers of each source give the columns their types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted value goes on in the next line: then some line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def open_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every column of a CSV file, or a folder of them, as text under its header name.

    Quoted values keep commas, doubled quotes, line breaks and outer spaces. Many tasks read a
    large file, each a part of it, unless a value holds a line break: only then one task has to read
    it from end to end. A first look at the lines, which is split as well, tells which it is.
    """
    whole = has_line_breaks(spark, path)
    return spark.read.options(header=True, inferSchema=False, multiLine=whole, escape='"').csv(path)


def field(name: str) -> Column:
    """A column of an opened file; an empty field, quoted or not, is null."""
    column = F.col("`" + name.replace("`", "``") + "`")
    return F.nullif(column, F.lit("")).alias(name)
