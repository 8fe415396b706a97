"""Schemas for every table the library reads or writes: columns, types, constraints and keys.

Loading, quality checks and database DDL are all derived from these declarations.
"""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is in code points; ``required`` means NOT NULL."""

    name: str
    type: str = "string"
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition: its name, key columns and fields."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def delivered(self) -> list[Field]:
        """The fields that come from the source, excluding the load timestamp."""
        return [field for field in self.fields if field != LOADED_AT]

    @property
    def key_fields(self) -> list[Field]:
        return [field for field in self.fields if field.name in self.key]

    @property
    def values(self) -> list[str]:
        """The names of the non-key source columns."""
        return [field.name for field in self.delivered if field.name not in self.key]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def only(self, *columns: str) -> "Table":
        """Return a copy with only the given columns, ignoring any that the table lacks."""
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in columns)
        )


LOADED_AT = Field("loaded_at", "timestamp_ntz")

# A ratio above 1 means a hospital readmits more patients with a condition than expected.
RATIO = "excess_readmission_ratio"

# The standard quality measure groups. Stored rows may contain others.
MEASURE_GROUPS = (
    "mortality",
    "readmission",
    "safety",
    "patient_experience",
    "timely_effective",
)

_FACILITY_ID = Field("facility_id", max_length=10, required=True)
_STATE = Field("state", max_length=2)

# The star schema, with the types and length limits used in the relational database.
HOSPITALS = Table(
    "dim_hospital",
    key=("facility_id",),
    fields=(
        _FACILITY_ID,
        Field("facility_name", required=True),
        Field("address"),
        Field("citytown", max_length=100),
        Field("countyparish", max_length=100),
        _STATE,
        Field("zip_code", max_length=10),
        Field("telephone_number", max_length=20),
        Field("hospital_type", max_length=100),
        Field("hospital_ownership", max_length=100),
        Field("emergency_services", "boolean"),
        Field("hospital_overall_rating", "smallint"),
        Field("hospital_overall_rating_footnote"),
        Field("meets_criteria_for_birthing_friendly_designation", max_length=10),
        LOADED_AT,
    ),
)

GROUP_FIELDS = (
    Field("facility_measure_count", "smallint"),
    Field("group_measure_count", "smallint"),
    Field("count_better", "smallint"),
    Field("count_no_different", "smallint"),
    Field("count_worse", "smallint"),
    Field("group_footnote"),
)

SUMMARY = Table(
    "fact_measure_summary",
    key=("facility_id", "measure_group"),
    fields=(
        _FACILITY_ID,
        Field("measure_group", max_length=20, required=True),
        *GROUP_FIELDS,
    ),
)

DETAIL = Table(
    "fact_readmission_detail",
    key=("facility_id", "measure_name", "start_date"),
    fields=(
        _FACILITY_ID,
        Field("measure_name", max_length=100, required=True),
        _STATE,
        Field(RATIO, "decimal(6,4)"),
        Field("predicted_readmission_rate", "decimal(6,4)"),
        Field("expected_readmission_rate", "decimal(6,4)"),
        Field("number_of_discharges", "int"),
        Field("number_of_readmissions", "int"),
        Field("start_date", "date", required=True),
        Field("end_date", "date"),
        Field("footnote"),
    ),
)

# In load order: the fact tables reference the hospital dimension.
STAR_TABLES = (HOSPITALS, SUMMARY, DETAIL)

# Each hospital's risk tier, derived from the star schema.
TIERED = Table(
    "risk_tiers",
    key=("facility_id",),
    fields=(
        Field("facility_id"),
        Field("facility_name"),
        Field("state"),
        Field("conditions_over_expected", "bigint"),
        Field("conditions_reported", "bigint"),
        Field("risk_tier"),
    ),
)

# Raw rows have three ingestion metadata columns followed by string columns. A redelivered row
# keeps its record_id.
_RECORD_ID = Field("record_id", "bigint")
SNAPSHOT_AT = Field("snapshot_at", "timestamp_ntz")
ARRIVAL_FIELDS = (_RECORD_ID, SNAPSHOT_AT, Field("received_at", "timestamp_ntz"))
ARRIVAL_COLUMNS = tuple(field.name for field in ARRIVAL_FIELDS)

# Among raw rows with the same key, the one with the highest values in these columns is the latest.
RECENCY_FIELDS = (SNAPSHOT_AT, _RECORD_ID)
RECENCY_COLUMNS = tuple(field.name for field in RECENCY_FIELDS)

# Raw hospital rows include the summary in wide format: each group's fields, prefixed with its name.
WIDE_GROUP_FIELDS = tuple(
    Field(f"{group}_{field.name}", field.type)
    for group in MEASURE_GROUPS
    for field in GROUP_FIELDS
)


def _raw_table(name: str, *fields: Field) -> Table:
    string_fields = (Field(field.name) for field in fields)
    return Table(name, key=("record_id",), fields=(*ARRIVAL_FIELDS, *string_fields))


RAW_HOSPITALS = _raw_table("raw_hospitals", *HOSPITALS.delivered, *WIDE_GROUP_FIELDS)
RAW_READMISSIONS = _raw_table(
    "raw_readmissions", *DETAIL.fields, Field("facility_name")
)

# One row per dataset download.
PULLS = Table(
    "dataset_pulls",
    key=("pull_id",),
    fields=(
        Field("pull_id", "bigint"),
        Field("dataset_name"),
        Field("dataset_id"),
        Field("started_at", "timestamp_ntz"),
    ),
)

# One row per logged response to a page request. Status and body are null after a timeout.
RESPONSES = Table(
    "api_responses",
    key=("response_id",),
    fields=(
        Field("response_id", "bigint"),
        Field("pull_id", "bigint"),
        Field("page_offset", "bigint"),
        Field("attempt", "int"),
        Field("fetched_at", "timestamp_ntz"),
        Field("http_status", "int"),
        Field("body"),
    ),
)

# The input to the dashboard and the classifier: one row per hospital.
EXPORT = Table(
    "modeling_export",
    key=("facility_id",),
    fields=(
        Field("facility_id"),
        Field("facility_name"),
        Field("state"),
        Field("hospital_ownership"),
        Field("hospital_type"),
        Field("emergency_services", "boolean"),
        Field("hospital_overall_rating", "smallint"),
        Field("total_discharges", "bigint"),
        Field("conditions_reported", "bigint"),
        Field("conditions_over_expected", "bigint"),
        Field("risk_tier"),
    ),
)

# The export numbered in file order, as typed columns and as CSV lines.
_LINE_NO = Field("line_no", "bigint")
DATASET = Table("modeling_dataset", key=("line_no",), fields=(_LINE_NO, *EXPORT.fields))
EXPORT_LINES = Table(
    "modeling_csv", key=("line_no",), fields=(_LINE_NO, Field("csv_line"))
)

# Saved selections for the dashboard's filters and hospital lookup.
SELECTIONS = Table(
    "dashboard_selections",
    key=("selection_id",),
    fields=(
        Field("selection_id", "bigint"),
        Field("states", "array<string>"),
        Field("ownerships", "array<string>"),
        Field("tiers", "array<string>"),
        Field("facility_name"),
    ),
)

INPUT_TABLES = (
    PULLS,
    RESPONSES,
    RAW_HOSPITALS,
    RAW_READMISSIONS,
    *STAR_TABLES,
    DATASET,
    EXPORT_LINES,
    SELECTIONS,
)
