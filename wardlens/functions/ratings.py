"""Rating definitions: eligibility, tiers, national comparison labels and star measures."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from wardlens.functions.text import contains_ignoring_case

# Hospital types eligible for an overall star rating.
ELIGIBLE_TYPES = (
    "Acute Care Hospitals",
    "Acute Care - Veterans Administration",
    "Acute Care - Department of Defense",
    "Childrens",
)

# Performance tiers and their rating thresholds.
UNRATED = "Unrated"
HIGH_PERFORMING = "High Performing"
AVERAGE = "Average"
BELOW_AVERAGE = "Below Average"
HIGH_RATING = 4
AVERAGE_RATING = 3

# National comparison labels used in the source data.
WORSE_THAN_NATION = "Worse than the national rate"
BETTER_THAN_NATION = "Better than the national rate"

# Patient survey measure ID for the overall star rating.
OVERALL_STAR_MEASURE = "H_STAR_RATING"


def is_rating_eligible(hospital_type: Column) -> Column:
    """Check whether a hospital type is eligible for a rating; false for null or unknown types."""
    return coalesce(hospital_type.isin(*ELIGIBLE_TYPES), lit(False))


def performance_tier(rating: Column) -> Column:
    """Map a star rating to a tier. Only exactly 3 is Average, so 3.5 maps to Below Average."""
    return (
        when(rating >= HIGH_RATING, HIGH_PERFORMING)
        .when(rating == AVERAGE_RATING, AVERAGE)
        .when(rating.isNotNull(), BELOW_AVERAGE)
        .otherwise(UNRATED)
    )


def is_star_measure(measure_id: Column | str) -> Column:
    """Check whether a patient survey measure ID identifies a star rating measure."""
    return contains_ignoring_case(measure_id, "STAR")
