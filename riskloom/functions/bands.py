"""Named bands for probabilities and effect sizes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

# Band names mapped to their inclusive lower bounds, in descending order.
CARD_RISK_LEVELS = {"HIGH": 0.7, "MEDIUM": 0.3, "LOW": float("-inf")}
LOAN_RISK_LEVELS = {"CRITICAL": 0.8, "HIGH": 0.6, "MEDIUM": 0.3, "LOW": float("-inf")}
EFFECT_SIZES = {"Large": 0.8, "Medium": 0.5, "Small": 0.2, "Negligible": float("-inf")}


def assign_band(column: str, bands: Mapping[str, float]) -> Column:
    """Return the first band whose lower bound the value meets or exceeds, or null for a null value."""
    return coalesce(
        *[when(col(column) >= lower_bound, name) for name, lower_bound in bands.items()]
    )
