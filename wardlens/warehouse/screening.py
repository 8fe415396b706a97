"""Validate raw string rows against a warehouse table's schema and report rejection reasons.

Validation does not cast values. Its output has the table's source columns, the lineage columns,
and an ``outcome``: accepted, invalid or orphaned.
"""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, trim, when

from wardlens.functions import raw_text
from wardlens.operators.lookup import KeySet
from wardlens.schema import ARRIVAL_COLUMNS, GROUP_FIELDS, MEASURE_GROUPS, Field, Table

ACCEPTED = "accepted"
INVALID = "invalid"
ORPHANED = "orphaned"

UNKNOWN_FACILITY_REASON = "facility_id is not a known hospital"
ERROR_SEPARATOR = "; "


def known_facilities(hospitals: DataFrame) -> KeySet:
    return KeySet(hospitals, "facility_id")


def is_valid(table: Table) -> Column:
    """Check a raw row's required values, lengths and types. The result is never null."""
    fields = table.delivered
    conditions = [
        *(raw_text.is_present(field.name) for field in fields if field.required),
        *(
            f"{raw_text.is_too_long(field.name, field.max_length)} IS NOT TRUE"
            for field in fields
            if field.max_length
        ),
        raw_text.all_castable(fields),
    ]
    return expr(f"({' AND '.join(conditions)}) IS TRUE")


def _field_error_conditions(field: Field) -> Iterator[tuple[str, str]]:
    """Yield a (SQL failure condition, error message) pair for each check on a field."""
    if field.required:
        yield raw_text.is_missing(field.name), "is missing"
    if field.max_length:
        too_long = raw_text.is_too_long(field.name, field.max_length)
        yield too_long, f"is longer than {field.max_length}"
    if field.type != "string":
        yield f"NOT {raw_text.all_castable([field])}", f"is no valid {field.type}"


def validation_errors(table: Table) -> Column:
    """Return a raw row's concatenated error messages, or null if the row is valid."""
    error_exprs = ", ".join(
        f"if({condition}, '{field.name} {message}', NULL)"
        for field in table.delivered
        for condition, message in _field_error_conditions(field)
    )
    return expr(f"nullif(concat_ws('{ERROR_SEPARATOR}', {error_exprs}), '')")


def typed_columns(fields: Iterable[Field]) -> dict[str, Column]:
    """Map each field name to an expression that casts its raw value. Assumes valid rows."""
    return {
        field.name: expr(raw_text.cast_text(field.name, field.type)) for field in fields
    }


def filter_valid_rows(raw: DataFrame, table: Table) -> DataFrame:
    """Return the valid raw rows, cast to the table's types. ``raw`` may be a stream."""
    return raw.filter(is_valid(table)).withColumns(typed_columns(table.delivered))


def validate_rows(
    raw: DataFrame,
    table: Table,
    facilities: KeySet | None = None,
    lineage_cols: Sequence[str] = ARRIVAL_COLUMNS,
) -> DataFrame:
    """Add an ``outcome`` to each raw row. Valid rows not matching ``facilities`` are orphaned."""
    output_cols = [*lineage_cols, *(field.name for field in table.delivered)]
    df = raw.selectExpr(*output_cols)
    outcome = when(~is_valid(table), INVALID)
    if facilities is not None:
        df = facilities.flag(df, trim("facility_id"), "is_known")
        outcome = outcome.when(~col("is_known"), ORPHANED)
    return df.withColumn("outcome", outcome.otherwise(ACCEPTED)).selectExpr(
        *output_cols, "outcome"
    )


def accepted(validated: DataFrame, table: Table) -> DataFrame:
    """Return the accepted rows, cast to the table's types."""
    df = validated.filter(col("outcome") == ACCEPTED).drop("outcome")
    return df.withColumns(typed_columns(table.delivered))


def get_rejected_rows(validated: DataFrame, table: Table) -> DataFrame:
    """Return the rejected rows for quarantine, with their original strings and a ``reason``."""
    reason = when(col("outcome") == ORPHANED, UNKNOWN_FACILITY_REASON).otherwise(
        validation_errors(table)
    )
    return validated.filter(col("outcome") != ACCEPTED).withColumn("reason", reason)


def summary_candidates(raw_hospitals: DataFrame) -> DataFrame:
    """Unpivot raw hospital rows into a raw summary row for each measure group that has a value."""
    field_names = [field.name for field in GROUP_FIELDS]
    stack_args = (
        ", ".join([f"'{group}'", *(f"{group}_{name}" for name in field_names)])
        for group in MEASURE_GROUPS
    )
    stack_expr = f"stack({len(MEASURE_GROUPS)}, {', '.join(stack_args)})"
    return raw_hospitals.selectExpr(
        *ARRIVAL_COLUMNS,
        "facility_id",
        f"{stack_expr} AS (measure_group, {', '.join(field_names)})",
    ).filter(" OR ".join(map(raw_text.is_present, field_names)))
