"""Readers and writers for the retail tables.

Tables are Parquet folders or files named ``<table>.parquet`` below a data
folder. Readers return lazy DataFrames, so Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry.sources.schemas import TABLE_SCHEMAS


# Quotes in a text are doubled and nothing else is escaped. Outer white space stays. An empty field is null, a
# quoted empty field is empty text. Times keep their microseconds.
CSV_FORMAT = {
    "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# What the parser puts in place of an empty field; not empty text, which would make quoted empty fields null too.
NO_VALUE = "\x00"


class SchemaMismatch(ValueError):
    """A file does not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, what: str = "input") -> None:
    """Raise ``SchemaMismatch`` unless every declared column is present with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_parquet(spark: SparkSession, path: str,
                 schema: T.StructType | None = None) -> DataFrame:
    """Scan Parquet; with ``schema``, check the file against it and keep its columns."""
    df = spark.read.parquet(path)
    if schema is not None:
        check_schema(df.schema, schema, path)
        df = df.select(*schema.fieldNames())
    return df


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV that loses nothing: see ``CSV_FORMAT``. Fails rather than replace existing data."""
    df.write.mode("errorifexists").options(**CSV_FORMAT, header=True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = False,
             bad_record: str | None = None, line_breaks: bool = True) -> DataFrame:
    """Scan headed CSV with a declared schema, inferred types, or all strings.

    With a schema, the header must name its columns in their order. ``bad_record`` names an added column that holds the
    text of records that don't fit the schema; their other columns are then unreliable. Without it such values
    become null. Texts may hold line breaks, for which each file is read by one task; files without any can be
    split with ``line_breaks`` off.
    """
    reader = spark.read.options(**CSV_FORMAT, header=True, multiLine=line_breaks, nullValue=NO_VALUE)
    try:
        if schema is None:
            return reader.option("inferSchema", infer).csv(path)
        if bad_record:
            schema = T.StructType([*schema.fields, T.StructField(bad_record, T.StringType())])
            reader = reader.option("columnNameOfCorruptRecord", bad_record)
        return reader.schema(schema).option("enforceSchema", False).csv(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"there is no CSV export at {path}") from error
        raise


def read_table(spark: SparkSession, data_dir: str, name: str, checked: bool = True) -> DataFrame:
    """One of the retail tables below ``data_dir``, checked against its declared schema."""
    schema = TABLE_SCHEMAS.get(name) if checked else None
    return read_parquet(spark, table_path(data_dir, name), schema)


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: tuple[str, ...] = ()) -> None:
    """Write a table to a new folder; it fails rather than replace existing data."""
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_FORMAT, header=True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_report(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a report and return it read back from storage, free of lineage."""
    write_table(df, path, fmt)
    if fmt == "csv":
        return read_csv(spark, path, df.schema)
    return spark.read.parquet(path)
