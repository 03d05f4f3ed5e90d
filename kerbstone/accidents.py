"""Schema and processing rules for road-accident records.

Override a rule with `dataclasses.replace`, for example `replace(CLEANING_RULES, keep_keyless=True)`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofweek, hour, month, quarter

from kerbstone.functions.features import (
    bucketize,
    flag,
    guarded_ratio,
    contains_any,
    ordinal_score,
    weekend_flag,
)
from kerbstone.operators.derivation import Feature
from kerbstone.operators.summaries import GroupSummary
from kerbstone.operators.validation import Range, RowChecks
from kerbstone.plans.balancing import BalancingRules
from kerbstone.plans.cleaning import CleaningRules
from kerbstone.plans.preparation import PipelineConfig
from kerbstone.plans.reduction import ReductionRules
from kerbstone.plans.transformation import TransformationRules
from kerbstone.sources.csv_exports import ExportField

# Accident record schema: CSV header, column name and raw data type.
LAYOUT = (
    ExportField("Accident_Index", "accident_index", "string"),
    ExportField("Accident_Severity", "accident_severity", "string"),
    ExportField("Date", "accident_date", "string"),
    ExportField("Time", "accident_time", "string"),
    ExportField("Year", "accident_year", "int"),
    ExportField("Day_of_Week", "day_of_week", "string"),
    ExportField("Latitude", "latitude", "string"),
    ExportField("Longitude", "longitude", "string"),
    ExportField("Location_Easting_OSGR", "location_easting_osgr", "double"),
    ExportField("Location_Northing_OSGR", "location_northing_osgr", "double"),
    ExportField("Police_Force", "police_force", "string"),
    ExportField("Local_Authority_(District)", "local_authority_district", "string"),
    ExportField("Local_Authority_(Highway)", "local_authority_highway", "string"),
    ExportField("LSOA_of_Accident_Location", "lsoa_of_accident_location", "string"),
    ExportField("Road_Type", "road_type", "string"),
    ExportField("Speed_limit", "speed_limit", "double"),
    ExportField("Weather_Conditions", "weather_conditions", "string"),
    ExportField("Road_Surface_Conditions", "road_surface_conditions", "string"),
    ExportField("Light_Conditions", "light_conditions", "string"),
    ExportField("Urban_or_Rural_Area", "urban_or_rural_area", "string"),
    ExportField("Number_of_Vehicles", "number_of_vehicles", "int"),
    ExportField("Number_of_Casualties", "number_of_casualties", "int"),
    ExportField("Officer_Notes", "officer_notes", "string"),
)
HEADER_BY_COLUMN = {field.name: field.header for field in LAYOUT}

# Each feed report is an accident record plus a report ID and timestamp.
FEED_SCHEMA = ", ".join(
    [
        "report_id bigint",
        "reported_at timestamp_ntz",
        *(f"{field.name} {field.data_type}" for field in LAYOUT),
    ]
)

KEY_COLUMN = "accident_index"
SEVERITY = "accident_severity"
DISTRICT = "local_authority_district"
COORDINATES = ("latitude", "longitude")
GRID_COORDINATES = ("location_easting_osgr", "location_northing_osgr")
MEASURE_COLUMNS = ("speed_limit", "number_of_vehicles", "number_of_casualties")
CATEGORICAL_COLUMNS = (
    "road_type",
    "weather_conditions",
    "road_surface_conditions",
    "light_conditions",
    "urban_or_rural_area",
)

# Fill value for missing strings, and the accepted date and time formats.
PLACEHOLDER = "Unknown"
DATE_FORMATS = ("dd/MM/yyyy", "yyyy-MM-dd")
TIME_FORMATS = ("HH:mm", "HH:mm:ss")

# Day names as they appear in the source data after lower-casing.
DAY_NAMES = [
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
]

# The severity classes and their scores.
SEVERITY_SCORES = {"slight": 1, "serious": 2, "fatal": 3}
SEVERITY_CLASSES = tuple(SEVERITY_SCORES)
SEVERE_CLASSES = ("serious", "fatal")

# Inclusive hour ranges for each period of the day; all other hours are night.
TIME_PERIODS = {"morning": (5, 11), "afternoon": (12, 16), "evening": (17, 20)}

# Risk keywords for weather, road surface and light. A row is high-risk only if all three match.
RISKY_WEATHER = ("rain", "snow", "fog")
RISKY_SURFACE = ("wet", "snow", "ice")
RISKY_LIGHT = ("dark", "night")


def is_severe() -> Column:
    """Return whether a cleaned row is labelled serious or fatal."""
    return col(SEVERITY).isin(*SEVERE_CLASSES)


def _high_risk_flag(weather: Column, surface: Column, light: Column) -> Column:
    return flag(
        contains_any(weather, RISKY_WEATHER)
        & contains_any(surface, RISKY_SURFACE)
        & contains_any(light, RISKY_LIGHT)
    )


HOUR_OF_DAY = Feature("hour_of_day", ("time_std",), hour)
TIME_PERIOD = Feature(
    "time_period",
    ("time_std",),
    lambda time: bucketize(hour(time), TIME_PERIODS, "night"),
)
CALENDAR_FEATURES = (
    Feature("day_of_week", ("date_std",), dayofweek),
    Feature("is_weekend", ("date_std",), weekend_flag),
    Feature("month", ("date_std",), month),
    Feature("quarter", ("date_std",), quarter),
)
RISK_FEATURES = (
    Feature(
        "vehicles_per_casualty",
        ("number_of_vehicles", "number_of_casualties"),
        guarded_ratio,
    ),
    Feature(
        "severity_score",
        (SEVERITY,),
        lambda label: ordinal_score(label, SEVERITY_SCORES),
    ),
    Feature(
        "high_risk_conditions",
        ("weather_conditions", "road_surface_conditions", "light_conditions"),
        _high_risk_flag,
    ),
)

# Row-level validation: the required label column and valid numeric ranges.
ROW_CHECKS = RowChecks(
    label=SEVERITY,
    ranges={
        "latitude": Range(-90, 90),
        "longitude": Range(-180, 180),
        "speed_limit": Range(0, 150),
        "number_of_vehicles": Range(low=0),
        "number_of_casualties": Range(low=0),
    },
)

CLEANING_RULES = CleaningRules(
    checks=ROW_CHECKS,
    key=KEY_COLUMN,
    record_id="record_id",
    placeholder=PLACEHOLDER,
    numbers=("accident_year", *COORDINATES, *GRID_COORDINATES, *MEASURE_COLUMNS),
    capped=MEASURE_COLUMNS,
    integers=("accident_year", *MEASURE_COLUMNS),
    dates={"accident_date": "date_std"},
    date_formats=DATE_FORMATS,
    times={"accident_time": "time_std"},
    time_formats=TIME_FORMATS,
)

# Invalid keys: the placeholder, and long IDs that a spreadsheet converted to scientific notation, e.g. 2.01E+13.
INVALID_KEY_PATTERN = r"(?i)unknown|[0-9](\.[0-9]+)?e\+[0-9]+"

# Like CLEANING_RULES, but preserves records with missing or invalid keys and columns with zero spread,
# treats blank strings as missing, and compares keys case-insensitively.
LENIENT_CLEANING_RULES = replace(
    CLEANING_RULES,
    blank_as_missing=True,
    fold_keys=True,
    keep_keyless=True,
    false_keys=INVALID_KEY_PATTERN,
    skip_flat=True,
)

BALANCING_RULES = BalancingRules(
    label=SEVERITY, classes=SEVERITY_CLASSES, record_id="record_id"
)

ROAD_WEATHER_SUMMARY = GroupSummary(
    keys=("road_type", "weather_conditions"),
    count="total_accidents",
    means={"avg_casualties": "number_of_casualties", "avg_speed_limit": "speed_limit"},
)

# Drop the grid coordinates (redundant with latitude and longitude), the four administrative
# codes, and the raw date and time (superseded by the parsed columns).
REDUCTION_RULES = ReductionRules(
    summary=ROAD_WEATHER_SUMMARY,
    dropped=(
        "location_easting_osgr",
        "location_northing_osgr",
        "police_force",
        "local_authority_district",
        "local_authority_highway",
        "lsoa_of_accident_location",
        "accident_date",
        "accident_time",
    ),
)

TRANSFORMATION_RULES = TransformationRules(
    types={
        **dict.fromkeys(COORDINATES, "double"),
        **dict.fromkeys(CLEANING_RULES.integers, "int"),
    },
    hour=HOUR_OF_DAY,
    categories=CATEGORICAL_COLUMNS,
    features=(*CALENDAR_FEATURES, TIME_PERIOD, *RISK_FEATURES),
)

# The preparation pipeline rejects input that is missing any of these columns.
REQUIRED_FIELDS = (
    "accident_severity",
    "latitude",
    "longitude",
    "speed_limit",
    "number_of_casualties",
    "accident_time",
    "road_type",
    "weather_conditions",
)

PIPELINE_CONFIG = PipelineConfig(
    ("record_id", *REQUIRED_FIELDS),
    CLEANING_RULES,
    BALANCING_RULES,
    REDUCTION_RULES,
    TRANSFORMATION_RULES,
)
