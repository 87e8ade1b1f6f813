"""Read the input tables with their declared schemas."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.functions.sql import literal, quoted
from carsift.schema import RECORD_TYPES, TABLE_SCHEMAS
from carsift.sources.folders import exists, get_total_bytes
from carsift.sources.published import resolve_read_path

# Spark's minimum input split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of the input table ``table_name`` in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(
    spark: SparkSession, location: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read Parquet files, or a table published by this library, with the schema of ``table_name``.

    Set ``spread`` to repartition small inputs before expensive per-row work such as parsing.
    """
    location = resolve_read_path(spark, location)
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(location)
    return repartition_if_small(df, location) if spread else df


def repartition_if_small(df: DataFrame, location: str) -> DataFrame:
    """Repartition by the first column if the table is too small to give every core an input split.

    Larger tables skip both the shuffle and the input file listing.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        exists(spark, location)
        and get_total_bytes(spark, location) < parallelism * _MIN_SPLIT_BYTES
    )
    if is_small and len(df.inputFiles()) < parallelism:
        return df.repartition(parallelism, quoted(df.columns[0]))
    return df


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet record table from any producer and cast it to the record schema.

    Source columns may have hyphenated names, as in the JSON files, and inferred types. A missing
    column raises an error, since nulls would fail the filters and produce an empty report.
    Reading a value that cannot be cast losslessly also raises an error.
    """
    df = spark.read.parquet(resolve_read_path(spark, location))
    source_columns = {
        name.replace("-", "_"): (quoted(name), data_type)
        for name, data_type in df.dtypes
    }
    missing_columns = [name for name in RECORD_TYPES if name not in source_columns]
    if missing_columns:
        raise ValueError(
            f"{location} lacks the record columns {', '.join(missing_columns)}."
        )
    return df.selectExpr(
        *(
            f"{_lossless_cast_expr(*source_columns[name], target_type)} AS {name}"
            for name, target_type in RECORD_TYPES.items()
        )
    )


def fingerprint_snapshot(pages: DataFrame) -> str:
    """Hash a snapshot for change detection, using file metadata instead of the HTML when available."""
    try:
        metadata = pages.metadataColumn("_metadata")
        hashes_df = pages.select(
            F.xxhash64(
                "url",
                metadata.file_name,
                metadata.file_size,
                metadata.file_modification_time,
            )
        )
    except AnalysisException:
        hashes_df = pages.select(F.xxhash64("url", "html"))
    return (
        hashes_df.toDF("mark")
        .agg(F.expr("hex(xxhash64(count(*), bit_xor(mark)))"))
        .first()[0]
    )


def load(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read the input table ``table_name`` from ``data_dir``."""
    return read_table(spark, table_path(data_dir, table_name), table_name, spread)


def split_into_ranges(df: DataFrame, order: str, num_ranges: int) -> list[DataFrame]:
    """Split ``df`` into contiguous, similarly sized ranges of the non-null integer expression ``order``."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = (
        df.agg(F.percentile_approx(F.expr(order), quantiles)).first()[0]
        if quantiles
        else None
    )
    if not boundaries:
        return [df]
    lower_bounds = ["true", *(f"{order} > {boundary}" for boundary in boundaries)]
    upper_bounds = [*(f"{order} <= {boundary}" for boundary in boundaries), "true"]
    return [
        df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]


def _lossless_cast_expr(column: str, source_type: str, target_type: str) -> str:
    if target_type in (source_type, "string") or source_type == "int":
        return f"CAST({column} AS {target_type})"
    cast_expr = f"coalesce(try_cast({column} AS {target_type}), try_cast(try_cast({column} AS DOUBLE) AS {target_type}))"
    error_expr = f"raise_error(concat({literal(f'The column {column} holds a value that is no {target_type}: ')}, {column}))"
    return f"IF({column} IS NULL OR DOUBLE({cast_expr}) = try_cast({column} AS DOUBLE), {cast_expr}, {error_expr})"
