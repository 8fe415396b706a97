"""The per-hospital CSV export that feeds the dashboard and the classifier.

Exports written by this module are read back directly. External exports are *parsed* from CSV
files or a table of lines: each record gets a ``line_no``, typed columns, a ``problem`` that is
null for valid records, and its text as ``csv_line``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from wardlens.analyses.tiering import facility_tiers
from wardlens.functions import raw_text
from wardlens.functions.csv_text import LOSSLESS_CSV, csv_cells, csv_record
from wardlens.functions.tiers import DEFAULT_TIER_RULE, TierRule
from wardlens.operators.columns import with_column_evaluated_once
from wardlens.operators.lookup import lookup_join
from wardlens.schema import DATASET, EXPORT, EXPORT_LINES, Field
from wardlens.sources.folders import exists, materialize
from wardlens.sources.inputs import has_table, read_table
from wardlens.sources.published import (
    current_version_path,
    is_published,
    publish,
    write_version,
)

# Null markers in external exports. Matching is case- and whitespace-sensitive.
NULL_CELLS = ("", "NA", "N/A", "NaN")

HEADER = ",".join(EXPORT.columns)

# Multiline CSV files are not splittable, so cap each file at a size one task can handle.
ROWS_PER_FILE = 1_000_000

_TYPE_PATTERNS = raw_text.TYPE_PATTERNS | {"boolean": "(?i:true|false)"}


def modeling_dataset(
    hospitals: DataFrame, detail: DataFrame, *, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Return attributes, discharges, condition counts and tier per hospital with detail rows."""
    total_discharges = F.sum("number_of_discharges").alias("total_discharges")
    tiers = facility_tiers(detail, total_discharges, rule=rule)
    return hospitals.join(tiers, "facility_id").selectExpr(*EXPORT.columns)


def write_export(dataset: DataFrame, path: str) -> str:
    """Publish the dataset as CSV, replacing any previous export, and return the version's folder.

    Rows are sorted by ``facility_id`` across all files, because line order determines the
    train/test split and which hospital a name lookup returns.
    """
    return write_version(
        dataset.selectExpr(*EXPORT.columns).orderBy(*EXPORT.key),
        path,
        file_format="csv",
        header=True,
        emptyValue="",
        maxRecordsPerFile=ROWS_PER_FILE,
        **LOSSLESS_CSV,
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_export``. Empty strings become null; other values round-trip."""
    reader = spark.read.schema(EXPORT.ddl).options(
        header=True, mode="FAILFAST", **LOSSLESS_CSV
    )
    return reader.csv(current_version_path(spark, path))


def _cast_cell_sql(field: Field) -> str:
    """Return SQL that casts a valid cell to its type. Unlike raw text, strings are not trimmed."""
    return (
        field.name
        if field.type == "string"
        else raw_text.cast_text(field.name, field.type)
    )


def _parse_cells(records: DataFrame, cells: Column) -> DataFrame:
    """Validate and cast each record's ``cells`` array, which is null for malformed records."""
    values = transform(cells, lambda cell: when(~cell.isin(*NULL_CELLS), cell))
    untyped_records = with_column_evaluated_once(records, "cells", values).selectExpr(
        "*", *(f"cells[{index}] AS {name}" for index, name in enumerate(EXPORT.columns))
    )
    type_checks = " ".join(
        rf"WHEN {f.name} NOT RLIKE r'\A(?:{_TYPE_PATTERNS[f.type]})\z' THEN '{f.name} is unreadable'"
        for f in EXPORT.fields
        if f.type != "string"
    )
    malformed_check = (
        "WHEN cells IS NULL THEN 'the quoting or the number of fields is wrong'"
    )
    return untyped_records.selectExpr(
        "line_no",
        *(f"{_cast_cell_sql(field)} AS {field.name}" for field in EXPORT.fields),
        f"CASE {malformed_check} {type_checks} END AS problem",
        "csv_line",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse a table of ``line_no`` and ``csv_line``, skipping empty lines and headers.

    Parsing is stateless, so ``lines`` may be a streaming DataFrame.
    """
    line = col("csv_line")
    return _parse_cells(
        lines.filter(~line.isin("", HEADER)), csv_cells(line, len(EXPORT.fields))
    )


def _with_line_numbers(records: DataFrame) -> DataFrame:
    """Add a global 1-based ``line_no``. ``serial`` must be consecutive within each ``file``."""
    records = materialize(records)
    # Sort by name length first, so that part-100000 follows part-99999.
    cumulative_count = F.sum("size").over(Window.orderBy(length("file"), "file"))
    file_offsets = (
        records.groupBy("file")
        .agg(count("*").alias("size"), F.max("serial").alias("last"))
        .select("file", (cumulative_count - col("last")).alias("shift"))
    )
    records_with_offsets = lookup_join(records, materialize(file_offsets), ["file"])
    return records_with_offsets.withColumn("line_no", col("serial") + col("shift"))


def parse_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse CSV files whose header has the export's columns in any order, ignoring extra columns.

    ``line_no`` is the 1-based record number across all files, in file name order.
    """
    reader = spark.read.options(header=True, escape='"', multiLine=True)
    header_df = reader.csv(path)
    if missing_columns := [
        name for name in EXPORT.columns if name not in header_df.columns
    ]:
        raise ValueError(
            f"The export at {path} lacks the columns {', '.join(missing_columns)}."
        )
    raw_records = reader.csv(
        path,
        StructType([*header_df.schema, StructField("broken_record", StringType())]),
        columnNameOfCorruptRecord="broken_record",
        # With multiple files, fail on a mismatched header rather than misread the columns.
        enforceSchema=len(header_df.inputFiles()) == 1,
    )
    corrupt_record = col("broken_record")
    cells = array(*EXPORT.columns)
    records = raw_records.select(
        col("_metadata.file_path").alias("file"),
        monotonically_increasing_id().alias("serial"),
        coalesce(corrupt_record, csv_record(cells)).alias("csv_line"),
        when(corrupt_record.isNull(), cells).alias("cells"),
    )
    is_header = col("cells").eqNullSafe(lit(EXPORT.columns))
    return _parse_cells(_with_line_numbers(records).filter(~is_header), col("cells"))


def load_parsed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first export found in ``data_dir``: lines table, published CSV or external CSV."""
    published_path = f"{data_dir}/{EXPORT.name}"
    external_path = f"{data_dir}/{DATASET.name}.csv"
    if has_table(spark, data_dir, EXPORT_LINES):
        return parse_lines(read_table(spark, data_dir, EXPORT_LINES))
    if is_published(spark, published_path):
        return parse_files(spark, current_version_path(spark, published_path))
    if exists(spark, external_path):
        return parse_files(spark, external_path)
    raise FileNotFoundError(
        f"There is no CSV export in {data_dir}. Run build_modeling_dataset with it as the output."
    )


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("problem").isNull()).selectExpr(*DATASET.columns)


def quarantine_invalid_rows(parsed: DataFrame, output: str) -> DataFrame:
    """Quarantine invalid rows under ``output`` and return the valid ones, reading the export once."""
    is_invalid = col("problem").isNotNull()
    materialized = materialize(
        parsed.withColumn("csv_line", when(is_invalid, col("csv_line")))
    )
    invalid_rows = materialized.filter(is_invalid).select(
        "line_no", "csv_line", "problem"
    )
    publish(invalid_rows, f"{output}/quarantine/{EXPORT.name}")
    return get_valid_rows(materialized)
