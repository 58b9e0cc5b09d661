"""Batch and streaming readers that apply the declared schemas to input tables."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runlore.errors import IntegrityError, MissingInputError
from runlore.schemas import TABLE_SCHEMAS
from runlore.session import use_utc
from runlore.sources.storage import Folder


def open_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read ``location`` as a Parquet path if it contains a slash, otherwise as a catalog table."""
    use_utc(spark)
    try:
        if "/" in location:
            return spark.read.schema(schema).parquet(location)
        return conform_to_schema(spark.table(location), schema)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise MissingInputError(f"The table {location} does not exist.") from error
        raise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return open_table(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from one directory, failing on the first missing table."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream, processing new files in micro-batches."""
    use_utc(spark)
    if not Folder(spark, f"{data_dir}/{name}.parquet").exists():
        raise MissingInputError(f"The table {data_dir}/{name}.parquet does not exist.")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def require_non_null(df: DataFrame, schema: StructType) -> None:
    """Raise ``IntegrityError`` if a non-nullable column contains a null."""
    required = [field.name for field in schema if not field.nullable]
    violation = (
        df.select(required)
        .filter(" OR ".join(f"{c} IS NULL" for c in required))
        .first()
    )
    if violation is not None:
        raise IntegrityError(f"A required column is null in {violation.asDict()}.")


def require_unique_key(df: DataFrame, key: str) -> None:
    """Raise ``IntegrityError`` if ``key`` contains nulls or duplicates."""
    violation = df.groupBy(key).count().filter(f"{key} IS NULL OR count > 1").first()
    if violation is not None:
        raise IntegrityError(
            f"{key} must be filled and unique, but found {violation.asDict()}."
        )


def require_row_count(df: DataFrame, expected: int, name: str) -> None:
    """Raise ``IntegrityError`` unless the stored table ``name`` has the expected row count."""
    actual = df.count()
    if actual != expected:
        raise IntegrityError(
            f"{name} holds {actual} rows where {expected} were expected."
        )
