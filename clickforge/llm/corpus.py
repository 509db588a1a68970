"""Reading the corpus, storing intermediate tables and splitting texts into words.

A word is a run of characters other than the space and the ASCII control
characters tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.session import work_path
from clickforge.sources.tables import path_of

BREAKS = "\t\n\x0b\f\r"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(path_of(data_dir, "documents"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return the stored copy.

    Later steps read the copy instead of computing it again, and it survives
    the loss of any executor.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_list(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    spaced = F.coalesce(text, F.lit(""))
    for character in BREAKS:  # far cheaper than one translate over every character
        spaced = F.replace(spaced, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")
