"""Streaming flows for each feed: responses, raw hospital and readmission rows, and exports."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    lit,
    trim,
)

from wardlens.analyses.ratios import filter_non_null_ratios
from wardlens.analyses.tiering import facility_tiers
from wardlens.dashboard.export import get_valid_rows, parse_lines
from wardlens.functions.numbers import RATIO_SCALE, ratio_units, rounded_quotient
from wardlens.functions.tiers import HIGH, DEFAULT_TIER_RULE
from wardlens.ingest.audits import fetch_health
from wardlens.model.classifier import TierModel, tier_probability
from wardlens.schema import (
    DETAIL,
    HOSPITALS,
    RATIO,
    RECENCY_COLUMNS,
    RECENCY_FIELDS,
    TIERED,
    Field,
)
from wardlens.session import run_concurrently
from wardlens.sources.folders import materialize
from wardlens.sources.upserted import BucketedUpsertTable, UpsertTable
from wardlens.streaming.flow import BatchFlow, BatchLog, StatefulFlow
from wardlens.warehouse import screening

# A row is late if it is received more than this long after its snapshot.
LATENESS_THRESHOLD_HOURS = 168

_HEALTH_COUNTS = ("requests", "timeouts", "http_errors", "bad_bodies")

# Stored rows include the ordering columns used to select the latest row per key.
_CURRENT_HOSPITALS = replace(HOSPITALS, fields=(*HOSPITALS.delivered, *RECENCY_FIELDS))
_CURRENT_RATIOS = replace(
    DETAIL, fields=(*DETAIL.key_fields, DETAIL.field(RATIO), *RECENCY_FIELDS)
)
_TIERS = TIERED.only(
    "facility_id", "conditions_over_expected", "conditions_reported", "risk_tier"
)
_CURRENT_TIERS = replace(TIERED, fields=(*_TIERS.fields, Field("batch_id", "bigint")))


class FetchHealthFlow(BatchFlow):
    """Count the source's requests and failures per dataset and hour.

    Counts are additive, so each micro-batch appends partial counts and no window has to stay open
    for late responses.
    """

    def __init__(self, responses: DataFrame, pulls: DataFrame, folder: str):
        super().__init__(responses, folder)
        self.pulls = pulls
        self.counts = BatchLog(self.spark, f"{folder}/counts")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.append(self._added_up(fetch_health(self.pulls, batch_df)), batch_id)

    def result(self) -> DataFrame:
        counts_ddl = ", ".join(f"{name} bigint" for name in _HEALTH_COUNTS)
        counts_df = self.counts.read(
            f"dataset_name string, hour_start timestamp_ntz, {counts_ddl}"
        )
        return self._added_up(counts_df)

    @staticmethod
    def _added_up(counts_df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in _HEALTH_COUNTS)
        return counts_df.groupBy("dataset_name", "hour_start").agg(*sum_exprs)


class CurrentHospitalsFlow(BatchFlow):
    """Upsert raw hospital rows into a table of the latest valid row per facility.

    The table keeps each row's snapshot and record ID, so a late row never overwrites a newer one.
    """

    def __init__(self, raw_hospitals: DataFrame, folder: str):
        super().__init__(raw_hospitals, folder)
        self.table = UpsertTable(
            self.spark, f"{folder}/hospitals", _CURRENT_HOSPITALS, RECENCY_COLUMNS
        )
        self.quarantine = BatchLog(self.spark, f"{folder}/quarantine")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = screening.validate_rows(batch_df, HOSPITALS)
        run_concurrently(
            self.spark,
            partial(self.table.upsert, screening.accepted(validated_df, HOSPITALS)),
            partial(
                self.quarantine.append,
                screening.get_rejected_rows(validated_df, HOSPITALS),
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return self.table.read()


class CurrentTiersFlow(BatchFlow):
    """Keep the latest ratio per key and recompute tiers for the facilities in each micro-batch.

    Tiers are recomputed from those facilities' stored ratios, so a restatement can also lower a
    tier. They are stored by facility; names and states are joined at read time.
    """

    def __init__(self, raw_readmissions: DataFrame, hospitals: DataFrame, folder: str):
        super().__init__(raw_readmissions, folder)
        self.hospitals = hospitals
        self.ratios = BucketedUpsertTable(
            self.spark, f"{folder}/ratios", _CURRENT_RATIOS, RECENCY_COLUMNS
        )
        self.tiers = UpsertTable(
            self.spark, f"{folder}/tiers", _CURRENT_TIERS, ["batch_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ratios.upsert(screening.filter_valid_rows(batch_df, DETAIL))
        facility_ids_df = batch_df.select(
            trim("facility_id").alias("facility_id")
        ).distinct()
        tiers_df = facility_tiers(self.ratios.read_matching(facility_ids_df))
        self.tiers.upsert(tiers_df.withColumn("batch_id", lit(batch_id).cast("bigint")))

    def result(self) -> DataFrame:
        return self.hospitals.join(self.tiers.read(), "facility_id").select(
            *TIERED.columns
        )


class ConditionRiskFlow(StatefulFlow):
    """Track the record count, count above threshold and mean ratio per snapshot and condition.

    Redelivered records are deduplicated using the state store, which holds the first and last
    batch time of each record. Unlike ``dropDuplicates``, this aggregation combines duplicates
    before the shuffle.
    """

    def __init__(self, raw_readmissions: DataFrame, folder: str):
        deduplicated_df = (
            filter_non_null_ratios(
                screening.filter_valid_rows(raw_readmissions, DETAIL)
            )
            # In a streaming query this is the micro-batch timestamp, which is stable on replay.
            .withColumn("batch_time", current_timestamp())
            .groupBy(*RECENCY_COLUMNS, "measure_name", RATIO)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )
        super().__init__(deduplicated_df, folder)
        self.sums = BatchLog(self.spark, f"{folder}/sums")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sums_df = (
            batch_df.filter("is_new")
            .groupBy("snapshot_at", "measure_name")
            .agg(
                count("*").alias("records"),
                count_if(DEFAULT_TIER_RULE.is_over()).alias("records_over"),
                F.sum(ratio_units()).alias("units"),
            )
        )
        # State only advances when the batch is evaluated, so materialize it even if already logged.
        self.sums.append(materialize(sums_df), batch_id)

    def result(self) -> DataFrame:
        sums_df = self.sums.read("""snapshot_at timestamp_ntz, measure_name string,
               records bigint, records_over bigint, units bigint""")
        return sums_df.groupBy("snapshot_at", "measure_name").agg(
            F.sum("records").alias("records"),
            F.sum("records_over").alias("records_over"),
            rounded_quotient(F.sum("units"), F.sum("records") * RATIO_SCALE, 3).alias(
                "avg_ratio"
            ),
        )


class ArrivalQualityFlow(BatchFlow):
    """Route each incoming readmission row to the accepted table or the quarantine table."""

    def __init__(self, raw_readmissions: DataFrame, hospitals: DataFrame, folder: str):
        super().__init__(raw_readmissions, folder)
        self.facilities = screening.known_facilities(hospitals)
        self.accepted = BatchLog(self.spark, f"{folder}/accepted")
        self.quarantine = BatchLog(self.spark, f"{folder}/quarantine")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = screening.validate_rows(batch_df, DETAIL, self.facilities)
        run_concurrently(
            self.spark,
            partial(
                self.accepted.append, screening.accepted(validated_df, DETAIL), batch_id
            ),
            partial(
                self.quarantine.append,
                screening.get_rejected_rows(validated_df, DETAIL),
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        """Return total and late row counts by received date and outcome."""
        timestamps_ddl = "snapshot_at timestamp_ntz, received_at timestamp_ntz"
        is_late = expr(
            f"received_at > snapshot_at + INTERVAL {LATENESS_THRESHOLD_HOURS} HOURS"
        )
        return (
            self.accepted.read(timestamps_ddl)
            .withColumn("outcome", lit(screening.ACCEPTED))
            .union(self.quarantine.read(f"{timestamps_ddl}, outcome string"))
            .groupBy(col("received_at").cast("date").alias("received_on"), "outcome")
            .agg(count("*").alias("row_count"), count_if(is_late).alias("late_rows"))
        )


def score_lines(lines: DataFrame, model: TierModel) -> DataFrame:
    """Return the predicted tier and High-tier probability for each valid line of an export."""
    return model.score(get_valid_rows(parse_lines(lines))).select(
        "line_no",
        "facility_id",
        "predicted_tier",
        tier_probability(HIGH).alias("p_high"),
    )
