"""Declared schemas of every table; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
L = T.LongType()
I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The fourteen notification columns in table order.
NOTIFICATION_COLUMNS = [
    "reference",
    "subject",
    "notification_date",
    "last_update",
    "notification_type",
    "notification_category",
    "notification_source",
    "notification_status",
    "action_taken",
    "notification_from",
    "distribution_status",
    "product",
    "product_category",
    "risk_decision",
]
NOTIFICATION_DATES = ("notification_date", "last_update")
NOTIFICATION_TEXT = [c for c in NOTIFICATION_COLUMNS if c not in NOTIFICATION_DATES]

NOTIFICATIONS = _struct(
    *[(c, D if c in NOTIFICATION_DATES else S) for c in NOTIFICATION_COLUMNS]
)
HAZARD_COLUMNS = [
    "reference",
    "substance_hazard",
    "category",
    "analytical_result",
    "units",
    "sampling_date",
]
HAZARDS = _struct(("id", L), *[(c, D if c == "sampling_date" else S) for c in HAZARD_COLUMNS])
COUNTRIES = _struct(("id", L), ("reference", S), ("country", S), ("role", I))

STG_NOTIFICATIONS = _struct(*[(c, S) for c in NOTIFICATION_COLUMNS], ("batch_id", L))
STG_HAZARDS = _struct(*[(c, S) for c in HAZARD_COLUMNS], ("batch_id", L))
STG_COUNTRIES = _struct(("reference", S), ("country", S), ("role", I), ("batch_id", L))

XML_DOCUMENTS = _struct(("reference", S), ("xml", S), ("fetched_at", T.TimestampNTZType()))
LISTING_PAGES = _struct(("start_row", L), ("html", S), ("fetched_at", T.TimestampNTZType()))
GDP = _struct(("country_name", S), ("year", S), ("value", S))
TOBACCO_INDICATORS = _struct(
    ("country", S), ("year", I), ("indicator", S), ("stratum", S), ("data_value", T.DoubleType())
)
QUARANTINE = _struct(
    ("reference", S), ("fetched_at", T.TimestampNTZType()), ("path", S), ("reason", S), ("batch_id", L)
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "notifications": NOTIFICATIONS,
    "hazards": HAZARDS,
    "countries": COUNTRIES,
    "stg_notifications": STG_NOTIFICATIONS,
    "stg_hazards": STG_HAZARDS,
    "stg_countries": STG_COUNTRIES,
    "xml_documents": XML_DOCUMENTS,
    "listing_pages": LISTING_PAGES,
    "gdp": GDP,
    "tobacco_indicators": TOBACCO_INDICATORS,
    "quarantine": QUARANTINE,
}

TARGET_TABLES = ("notifications", "countries", "hazards")
STAGING_TABLES = ("stg_notifications", "stg_hazards", "stg_countries")

# The widths that each staging table accepts, per text column (characters).
STAGING_WIDTHS: dict[str, dict[str, int]] = {
    "stg_notifications": {
        "reference": 100,
        "subject": 500,
        "notification_date": 100,
        "last_update": 100,
        "notification_type": 255,
        "notification_category": 255,
        "notification_source": 255,
        "notification_status": 255,
        "action_taken": 255,
        "notification_from": 255,
        "distribution_status": 1000,
        "product": 255,
        "product_category": 255,
        "risk_decision": 255,
    },
    "stg_hazards": {
        "reference": 100,
        "substance_hazard": 255,
        "category": 255,
        "analytical_result": 255,
        "units": 255,
        "sampling_date": 10,
    },
    "stg_countries": {"reference": 255, "country": 255},
}

# The text of the youth cigarette-smoking indicator.
YOUTH_SMOKING = "Percentage of youth who currently smoke cigarettes"
