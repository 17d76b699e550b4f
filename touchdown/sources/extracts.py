"""Storing extracts and derived tables.

An extract is named by the job, the airport and the date range, and may
carry a version.  Layout: ``<root>/<name>/airport=<icao>/range=<start>_<end>[/version=<v>]``.
Nothing existing is replaced unless the caller asks for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from touchdown.functions.time import as_timestamp
from touchdown.sources.tables import MissingColumnError


def extract_path(root: str, name: str, airport: str, start, end, version: str | None = None) -> str:
    """Folder of one extract."""
    s = as_timestamp(start).strftime("%Y%m%dT%H%M%S")
    e = as_timestamp(end).strftime("%Y%m%dT%H%M%S")
    path = f"{root.rstrip('/')}/{name}/airport={airport}/range={s}_{e}"
    if version is not None:
        path += f"/version={version}"
    return path


def write_extract(df: DataFrame, root: str, name: str, airport: str, start, end,
                  version: str | None = None, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Write ``df`` as the named extract and return its folder.

    An existing extract is an error unless ``mode`` says otherwise; use a
    ``version`` to keep several runs of the same airport and range.
    """
    path = extract_path(root, name, airport, start, end, version)
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer = writer.option("header", True).option(
            "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").option(
            "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        writer.csv(path)
    else:
        writer.parquet(path)
    return path


def read_extract(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read back a Parquet extract."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   parse_dates: list[str] | None = None) -> DataFrame:
    """Read a CSV export with a declared schema; nothing is inferred.

    The header is checked first: a declared column that is absent fails
    here.  Columns named in ``parse_dates`` must be declared as timestamps.
    """
    header = spark.read.option("header", True).option("inferSchema", False).csv(path)
    missing = [c for c in schema.fieldNames() if c not in header.columns]
    if missing:
        raise MissingColumnError(f"declared columns absent from {path}: {missing}")
    for name in parse_dates or []:
        if not isinstance(schema[name].dataType, (T.TimestampNTZType, T.TimestampType)):
            raise TypeError(f"{name} is listed to parse as a date but declared {schema[name].dataType}")
    declared = set(schema.fieldNames())
    ordered = T.StructType([schema[c] if c in declared else T.StructField(c, T.StringType(), True)
                            for c in header.columns])
    df = (spark.read.option("header", True)
          .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
          .option("mode", "FAILFAST")
          .schema(ordered).csv(path))
    return df.select(*schema.fieldNames())
