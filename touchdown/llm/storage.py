"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchdown.session import run_dir

#: Rows of text handed to a Python worker at once; texts can be long.
TEXTS_PER_BATCH = "1000"


def text_session(spark: SparkSession) -> SparkSession:
    """Keep the Arrow batches of text columns small enough for a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return spark


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks that it ran, not
    the stages before them.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
