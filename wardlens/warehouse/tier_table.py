"""Keep the stored risk tier table in sync with the warehouse's readmission detail."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlens.analyses.tiering import hospital_tiers
from wardlens.schema import DETAIL, TIERED
from wardlens.warehouse.loading import write_sifted
from wardlens.warehouse.store import Warehouse


def get_tier_changes(old_tiers: DataFrame, new_tiers: DataFrame) -> DataFrame:
    """Return hospitals whose tier differs between two tier tables, including newly tiered ones."""

    def prefix_columns(tiers: DataFrame, prefix: str) -> DataFrame:
        return tiers.selectExpr(
            "facility_id",
            f"conditions_over_expected AS {prefix}_over",
            f"risk_tier AS {prefix}_tier",
        )

    return (
        prefix_columns(new_tiers, "new")
        .join(prefix_columns(old_tiers, "old"), "facility_id", "left")
        .filter(~col("old_tier").eqNullSafe(col("new_tier")))
        .select("facility_id", "old_over", "new_over", "old_tier", "new_tier")
    )


def refresh_tiers(
    warehouse: Warehouse, staged: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """Upsert staged rows into the detail table, recompute the tiers and return the changes.

    Tiers are fully recomputed from two columns of the merged detail rather than updated
    incrementally, so a refresh is idempotent and safe to retry if it fails between its two writes.
    """
    old_tiers = warehouse.read(TIERED)
    detail = write_sifted(warehouse, DETAIL, staged, merge=True)
    return get_tier_changes(
        old_tiers, warehouse.replace(TIERED, hospital_tiers(hospitals, detail))
    )
