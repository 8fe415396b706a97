"""Classify hospitals into risk tiers based on their readmission ratios."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from wardlens.schema import RATIO

HIGH, MEDIUM, LOW = TIERS = ("High", "Medium", "Low")


@dataclass(frozen=True)
class TierRule:
    """Tier cutoffs: ``high`` and ``medium`` are minimum counts of ratios above ``threshold``."""

    threshold: Decimal = Decimal("1.00")
    high: int = 4
    medium: int = 2

    def is_over(self, ratio_col: str = RATIO) -> Column:
        """Check whether a ratio exceeds the threshold (worse than expected); null if it is null."""
        return col(ratio_col) > lit(self.threshold)

    def tier(self, count_over_threshold: Column) -> Column:
        """Return the tier for a count of ratios above the threshold, or null for a null count."""
        return (
            when(count_over_threshold >= self.high, HIGH)
            .when(count_over_threshold >= self.medium, MEDIUM)
            .when(count_over_threshold.isNotNull(), LOW)
        )


DEFAULT_TIER_RULE = TierRule()
