"""Entity resolution for hospital ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, length, regexp_replace, when

from wardlens.functions.text import BLANK_ID, NOT_AVAILABLE, to_lower_alphanumeric
from wardlens.operators.components import connected_components
from wardlens.operators.edit_join import find_similar_pairs
from wardlens.operators.skew import (
    left_join_one_to_many,
    with_group_minimum,
    with_group_size,
)
from wardlens.sources.scratch import materialize

PHONE_DIGITS = 10
_TOWN = ["state", "city"]


def find_fuzzy_name_matches(dimension: DataFrame) -> DataFrame:
    """Find pairs of hospitals in the same city whose names are within an edit distance of two.

    Case, spacing and punctuation are ignored. Matching runs on distinct names, and only the
    matched names are then joined back to hospital ids.
    """
    name_key = to_lower_alphanumeric("hospital_name")
    normalised = dimension.select("hospital_id", *_TOWN, name_key.alias("text")).dropna(
        subset=_TOWN
    )
    hospitals = materialize(
        normalised.filter(f"hospital_id != '{BLANK_ID}' AND text != ''"), "names"
    )
    name_counts = hospitals.groupBy(*_TOWN, "text").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        *_TOWN, "text AS shorter", "text AS longer", "0 AS edit_distance"
    )
    pairs = find_similar_pairs(name_counts, _TOWN).unionByName(exact_matches)

    def alias_hospitals(name_column: str, id_column: str) -> DataFrame:
        return hospitals.withColumnsRenamed(
            {"text": name_column, "hospital_id": id_column}
        )

    # Both joins are salted to distribute the matches for a very common name across many tasks.
    matches = left_join_one_to_many(
        pairs, alias_hospitals("shorter", "one"), [*_TOWN, "shorter"], spread_by="one"
    )
    matches = materialize(matches, "half-matches")
    return (
        left_join_one_to_many(
            alias_hospitals("longer", "other"),
            matches,
            [*_TOWN, "longer"],
            spread_by="one",
        )
        .filter("edit_distance > 0 OR one < other")
        .selectExpr(
            "least(one, other) AS hospital_id_a",
            "greatest(one, other) AS hospital_id_b",
            *_TOWN,
            "edit_distance",
        )
    )


def build_identity_groups(history: DataFrame) -> DataFrame:
    """Group ids that are transitively linked by a shared phone number or address in any snapshot.

    Each id is linked only to the minimum id with the same phone number or address, so the edge
    count stays linear even when many hospitals share one.
    """
    listings = history.filter(f"hospital_id != '{BLANK_ID}'")
    digits = regexp_replace("phone", "[^0-9]+", "")
    address_columns = ["address", *_TOWN]
    has_address = expr(
        " AND ".join(
            f"{name} NOT IN ('', '{NOT_AVAILABLE}')" for name in address_columns
        )
    )
    contacts = array(
        when(length(digits) == PHONE_DIGITS, array(digits)),
        when(has_address, array(*address_columns)),
    )
    hospital_contacts = listings.select(
        "hospital_id", explode(contacts).alias("contact")
    )
    hospital_contacts = hospital_contacts.filter("contact IS NOT NULL").distinct()
    edges = with_group_minimum(
        hospital_contacts, ["contact"], "hospital_id", "least_user"
    )
    components = connected_components(edges.select("hospital_id", "least_user"))
    members = (
        listings.select("hospital_id")
        .distinct()
        .join(
            components.withColumnRenamed("node", "hospital_id"), "hospital_id", "left"
        )
        .selectExpr("hospital_id", "coalesce(parent, hospital_id) AS group_id")
    )
    members_with_size = with_group_size(
        members, ["group_id"], "hospital_id", "group_size"
    )
    return members_with_size.select("hospital_id", "group_id", "group_size")
