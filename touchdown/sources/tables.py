"""Reading the source tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from touchdown.sources.schemas import SOURCE_SCHEMAS


class MissingColumnError(ValueError):
    """A declared column is absent from the stored data."""


def require_columns(df: DataFrame, columns) -> DataFrame:
    """Fail early when any of ``columns`` is absent from ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"declared columns absent: {missing}")
    return df


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet`` (a file or a folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one source table with its declared schema.

    The stored schema is checked against the declaration first (footers only),
    so a renamed or missing column fails here instead of reading as nulls.
    """
    schema = schema or SOURCE_SCHEMAS[name]
    path = table_path(root, name)
    stored = spark.read.parquet(path)
    require_columns(stored, schema.fieldNames())
    return spark.read.schema(schema).parquet(path)


def read_with_row_order(spark: SparkSession, root: str, name: str,
                        schema: T.StructType | None = None) -> DataFrame:
    """Read a table with ``_row_order``: its position in stored order (file, then row)."""
    from pyspark.sql import functions as F

    df = read_table(spark, root, name, schema)
    return df.select(
        "*",
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.row_index").alias("row")).alias("_row_order"),
    )


@dataclass
class Tables:
    """Lazy access to the source tables below one folder.

    With ``staged_dir`` and ``airport``, tables staged by airport are read
    from that airport's partition of the staged copy.
    """

    spark: SparkSession
    root: str
    staged_dir: str | None = None
    airport: str | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            from touchdown.sources.staging import STAGED, read_staged

            if self.staged_dir and name in STAGED:
                self._cache[name] = read_staged(self.spark, self.staged_dir, name, self.airport)
            else:
                self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self.get(name)
