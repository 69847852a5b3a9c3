"""Schemas and readers for the trip tables, which hold visitor survey responses and trip costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabfit.frames import extend
from tabfit.functions.values import finite, is_finite
from tabfit.roles import Roles, require_columns
from tabfit.sources.tables import read_table

ID = "id"
# Input and submission CSV files use an uppercase id column name.
CSV_ID = "ID"
COST = "total_cost"

# Survey columns, in table order.
FEATURES = (
    "country",
    "age_group",
    "travel_with",
    "total_female",
    "total_male",
    "purpose",
    "main_activity",
    "info_source",
    "tour_arrangement",
    "package_transport_int",
    "package_accomodation",
    "package_food",
    "package_transport_tz",
    "package_sightseeing",
    "package_guided_tour",
    "package_insurance",
    "night_mainland",
    "night_zanzibar",
    "payment_mode",
    "first_trip_tz",
    "most_impressing",
)
NUMERICS = ("total_female", "total_male", "night_mainland", "night_zanzibar")
CATEGORIES = tuple(name for name in FEATURES if name not in NUMERICS)
ROLES = Roles(ID, COST, NUMERICS, CATEGORIES)
CSV_TYPES = dict.fromkeys(CATEGORIES, "string") | dict.fromkeys(
    (*NUMERICS, COST), "double"
)

FEED_SCHEMA = ", ".join(
    [
        f"message_id bigint, {ID} string, interviewed_at timestamp, sent_at timestamp",
        *(f"{name} {'double' if name in NUMERICS else 'string'}" for name in FEATURES),
        f"{COST} double",
    ]
)


def read_train(spark: SparkSession, folder: str) -> DataFrame:
    """Read all training trips. Raises `SchemaError` if the id, cost or a feature column is missing."""
    return require_columns(
        _read_trips(spark, folder, "trips_train"), [ID, *FEATURES, COST], "trips_train"
    )


def read_test(spark: SparkSession, folder: str) -> DataFrame:
    """Read the test trips, generating an id column if absent. Raises `SchemaError` if a feature column is missing."""
    return require_columns(
        _read_trips(spark, folder, "trips_test", ID), [ID, *FEATURES], "trips_test"
    )


def read_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training trips that have a finite cost."""
    return read_train(spark, folder).filter(is_finite(COST))


def read_with_log_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labelled trips with cost > -1 and add `log_cost`, ln(1 + cost), without clipping."""
    trips = read_labelled(spark, folder).filter(f"try_cast({COST} AS DOUBLE) > -1")
    return extend(trips, log_cost=f"log1p({finite(COST)})")


def _read_trips(
    spark: SparkSession, folder: str, name: str, id_column: str | None = None
) -> DataFrame:
    trips = read_table(spark, folder, name, CSV_TYPES, id_column)
    return trips if ID in trips.columns else trips.withColumnRenamed(CSV_ID, ID)
