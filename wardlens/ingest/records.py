"""Extract records from completed pulls as JSON strings or with one string column per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, explode

from wardlens.functions.json_text import JSON_TEXT, text_struct
from wardlens.ingest.pages import explode_records, records_as
from wardlens.ingest.paging import completed_pulls, with_bodies
from wardlens.operators.bounded import collect_bounded
from wardlens.options import MAX_COLUMNS


def number_records(pages_with_bodies: DataFrame, records: Column) -> DataFrame:
    """Explode to one row per ``record``, with a 1-based ``record_no`` per pull in source order."""
    return explode_records(pages_with_bodies, records).withColumn(
        "record_no", col("records_before") + col("position")
    )


def paged_records(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each record in the pages as a JSON string, with its record number and facility ID."""
    json_strings = records_as(JSON_TEXT)
    fields = records_as(text_struct(["facility_id"]))
    zipped = arrays_zip(json_strings.alias("text"), fields.alias("fields"))
    return number_records(with_bodies(pages, responses), zipped).selectExpr(
        "pull_id",
        "record_no",
        "page_offset",
        "record.fields.facility_id",
        "record.text AS record",
    )


def _disambiguate_column_names(
    keys: Sequence[str], reserved: Sequence[str]
) -> list[str]:
    """Append underscores to keys that would collide as case-insensitive Spark column names."""
    used_names = {name.lower() for name in reserved} | {""}
    names = []
    for name in keys:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names


def widen_records(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per record: ``pull_id``, ``record_no``, then a column per key, sorted by name.

    Missing keys and JSON nulls become null; numbers, booleans and nested values become JSON strings.
    """
    distinct_keys = completed_pulls(pages).select(explode("keys")).distinct()
    keys = sorted(
        row[0] for row in collect_bounded(distinct_keys, MAX_COLUMNS, "different keys")
    )
    id_cols = ("pull_id", "record_no")
    records = number_records(
        with_bodies(pages, responses), records_as(text_struct(keys))
    )
    return records.select(*id_cols, "record.*").toDF(
        *id_cols, *_disambiguate_column_names(keys, id_cols)
    )
