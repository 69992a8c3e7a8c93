"""Definitions of the seven source files in a release and the names of their derived tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Dataset:
    """A source file in a release and the normalised columns that jobs read from it."""

    domain: str
    file_name: str
    silver_table: str
    numbers: tuple[str, ...]
    """Columns cast to numeric types during cleaning."""
    measure_column: str | None = "measure_id"
    case_count_column: str | None = None
    """Column holding the sample size (number of cases) for a score."""
    required_texts: tuple[str, ...] = ()
    optional_texts: tuple[str, ...] = ()
    stripped: tuple[str, ...] = ()

    @property
    def bronze_table(self) -> str:
        """Name of the bronze table this file is ingested into."""
        return self.file_name.removesuffix(".csv").lower().replace("-", "_")

    @property
    def extract_name(self) -> str:
        """Short name used for a prebuilt bronze extract of this dataset."""
        return f"bronze_{self.domain}"

    @property
    def required_columns(self) -> tuple[str, ...]:
        measure_columns = (self.measure_column,) if self.measure_column else ()
        return ("facility_id", *measure_columns, *self.required_texts, *self.numbers)

    @property
    def source_columns(self) -> tuple[str, ...]:
        return (
            *self.required_columns,
            "facility_name",
            "city_town",
            *self.optional_texts,
        )


# The hospital dataset has counts of mortality, safety and readmission measures: the number
# reported, and how many of those were better or worse than the national benchmark.
MEASURE_GROUPS = ("mort", "safety", "readm")
COUNT_COLUMNS = tuple(
    template.format(group)
    for group in MEASURE_GROUPS
    for template in (
        "count_of_facility_{}_measures",
        "count_of_{}_measures_better",
        "count_of_{}_measures_worse",
    )
)

HOSPITALS = Dataset(
    domain="hospitals",
    file_name="Hospital_General_Information.csv",
    silver_table="hospital_general_information_history",
    numbers=("hospital_overall_rating",),
    measure_column=None,
    required_texts=("hospital_type",),
    optional_texts=(
        "address",
        "state",
        "zip_code",
        "county_parish",
        "telephone_number",
        "hospital_ownership",
        "emergency_services",
        *COUNT_COLUMNS,
    ),
)
COMPLICATIONS = Dataset(
    domain="complications",
    file_name="Complications_and_Deaths-Hospital.csv",
    silver_table="complications_and_deaths",
    numbers=("score", "lower_estimate", "higher_estimate"),
    optional_texts=("compared_to_national",),
    stripped=("compared_to_national",),
)
SURVEYS = Dataset(
    domain="surveys",
    file_name="HCAHPS-Hospital.csv",
    silver_table="hcahps",
    numbers=(
        "hcahps_answer_percent",
        "patient_survey_star_rating",
        "number_of_completed_surveys",
    ),
    measure_column="hcahps_measure_id",
    case_count_column="number_of_completed_surveys",
)
INFECTIONS = Dataset(
    domain="infections",
    file_name="Healthcare_Associated_Infections-Hospital.csv",
    silver_table="healthcare_associated_infections",
    numbers=("score",),
)
TIMELY_CARE = Dataset(
    domain="timely_care",
    file_name="Timely_and_Effective_Care-Hospital.csv",
    silver_table="timely_and_effective_care",
    numbers=("score", "sample"),
    case_count_column="sample",
)
UNPLANNED_VISITS = Dataset(
    domain="unplanned_visits",
    file_name="Unplanned_Hospital_Visits-Hospital.csv",
    silver_table="unplanned_hospital_visits",
    numbers=("score", "denominator"),
    case_count_column="denominator",
    optional_texts=("compared_to_national",),
)
SPENDING = Dataset(
    domain="spending",
    file_name="Medicare_Hospital_Spending_Per_Patient-Hospital.csv",
    silver_table="medicare_spending",
    numbers=("score",),
)

MEASURE_DATASETS = (
    COMPLICATIONS,
    SURVEYS,
    INFECTIONS,
    TIMELY_CARE,
    UNPLANNED_VISITS,
    SPENDING,
)
QUALITY_DATASETS = (COMPLICATIONS, INFECTIONS, UNPLANNED_VISITS, SPENDING)
DATASETS = (HOSPITALS, *MEASURE_DATASETS)

HOSPITAL_HISTORY = HOSPITALS.silver_table
HOSPITAL_LATEST = "hospital_general_information_latest"

DIM_HOSPITAL = "dim_hospital"
FACT_RATINGS = "fact_hospital_ratings"
FACT_QUALITY = "fact_quality_metrics"
FACT_SATISFACTION = "fact_patient_satisfaction"
SCORECARD = "gold_hospital_scorecard"
STAR_TABLES = (DIM_HOSPITAL, FACT_RATINGS, FACT_QUALITY, FACT_SATISFACTION)
GOLD_TABLES = (*STAR_TABLES, SCORECARD)

# The grain of the gold fact tables.
HOSPITAL_SNAPSHOT_KEY = ["hospital_id", "snapshot_date"]
