"""Reading document tables with their declared schemas.

A table named ``t`` lives at ``{base}/t.parquet``, a single file or a folder of part files.
The declared schema is always applied (no inference), and the file's own schema is compared
with it first, so a column that changed type fails the job instead of turning into nulls.
"""

from __future__ import annotations

import glob as _glob
import logging
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeledger.schemas import SCHEMAS
from tradeledger.sources.sinks import run_concurrently, stage

log = logging.getLogger(__name__)


class SchemaMismatch(ValueError):
    """A stored table does not have the columns and types its schema declares."""


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def _shape(dtype: T.DataType) -> str:
    """Type text without nullability, so that only names and types are compared."""
    if isinstance(dtype, T.StructType):
        return "struct<" + ",".join(f"{f.name}:{_shape(f.dataType)}" for f in dtype.fields) + ">"
    if isinstance(dtype, T.ArrayType):
        return f"array<{_shape(dtype.elementType)}>"
    if isinstance(dtype, T.MapType):
        return f"map<{_shape(dtype.keyType)},{_shape(dtype.valueType)}>"
    return dtype.simpleString()


def check_schema_of(spark: SparkSession, path: str, schema: T.StructType, table: str) -> None:
    """Fails if any part file of the table has other columns or types than ``schema`` declares."""
    declared = _shape(schema)

    def check(file: str) -> None:
        found = _shape(spark.read.parquet(file).schema)
        if found != declared:
            raise SchemaMismatch(f"{table} at {file} has schema {found}, declared {declared}")

    files = spark.read.schema(schema).parquet(path).inputFiles()
    run_concurrently(*[lambda file=file: check(file) for file in (files if len(files) > 1 else [path])], workers=32)


def read_table(spark: SparkSession, base: str, table: str, *, verify: bool = True) -> DataFrame:
    """Typed scan of one document table. Filters and projections applied later reach the scan."""
    schema = SCHEMAS[table]
    path = table_path(base, table)
    if verify:
        check_schema_of(spark, path, schema, table)
    return spark.read.schema(schema).parquet(path)


def _too_large(value: Column, declared: T.DataType) -> Column:
    """Whether a number in ``value`` does not fit the declared type."""
    if isinstance(declared, T.ArrayType):
        return F.coalesce(F.exists(value, lambda entry: _too_large(entry, declared.elementType)), F.lit(False))
    if isinstance(declared, T.StructType):
        fields = [_too_large(value[f.name], f.dataType) for f in declared.fields]
        return reduce(Column.__or__, fields)
    if isinstance(declared, T.DecimalType):
        return value.isNotNull() & value.try_cast(declared).isNull()
    return F.lit(False)


def oversized(df: DataFrame, table: str) -> Column:
    """Whether a row holds a number that the document table has no room for."""
    return reduce(Column.__or__, [_too_large(F.col(f.name), f.dataType) for f in SCHEMAS[table].fields
                                  if df.schema[f.name].dataType != f.dataType], F.lit(False))


def conformed(df: DataFrame, table: str) -> DataFrame:
    """The declared columns of a document table with their declared types, without any others. A number too large
    for its type fails the job."""
    checked = F.when(oversized(df, table), F.raise_error(F.lit(f"a number does not fit the types of {table}")))
    fields = SCHEMAS[table].fields
    first = fields[0]
    return df.select(F.coalesce(checked.cast(first.dataType), F.col(first.name).try_cast(first.dataType)).alias(first.name),
                     *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields[1:]])


def write_documents(df: DataFrame, base: str, table: str) -> DataFrame:
    """Writes a document table so that ``read_table`` takes it as input, and reads it back."""
    path = table_path(base, table)
    conformed(df, table).write.parquet(path)
    return df.sparkSession.read.schema(SCHEMAS[table]).parquet(path)


def write_fitting(df: DataFrame, base: str, table: str) -> DataFrame:
    """As ``write_documents``, for computed numbers that may outgrow the table: such rows are left out and written
    to ``{base}/oversized/{table}.parquet`` with their full numbers. Returns all rows as computed."""
    rows = stage(df, table)
    large = oversized(rows, table)
    write_documents(rows.where(~large), base, table)
    too_large = rows.where(large)
    if not too_large.isEmpty():
        log.warning("%s has rows with numbers that are too large to store", table)
        too_large.write.parquet(f"{base}/oversized/{table}.parquet")
    return rows


def _stream_glob(path: str) -> str:
    # The file stream source needs a folder or a glob; a single file is read through a glob
    # that matches only itself.
    if os.path.isfile(path) and not _glob.has_magic(path):
        return path[:-1] + f"[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, base: str, table: str, *,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a stream of arriving files, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_glob(table_path(base, table)))


def once(df: DataFrame, *keys: str) -> DataFrame:
    """Copies of one document count once.

    Copies are exact re-exports of a whole row, so equal keys mean equal rows and any
    survivor is the same; with no keys, exact copies of whole rows are removed.
    """
    return df.dropDuplicates(list(keys)) if keys else df.distinct()
