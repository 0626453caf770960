"""Schemas and readers for the input tables of the bundled analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quern.runtime import repartition_if_small

HEALTH_INDICATORS = (
    "highbp highchol cholcheck bmi smoker stroke heartdiseaseorattack physactivity fruits veggies hvyalcoholconsump "
    "anyhealthcare nodocbccost genhlth menthlth physhlth diffwalk sex age education income"
).split()
HEART_FEATURES = (
    "age sex cp trestbps chol fbs restecg thalach exang oldpeak slope ca thal".split()
)
SCAN_CATEGORICAL_COLUMNS = ["age", "ethnicity", "gender"]
SKIN_TEMPERATURE_COLUMNS = (
    "t_rc1 t_rc_max1 t_lc1 t_lc_max1 canthimax1 t_fhcc1 t_fhrc1 t_fhlc1 t_fh_max1 t_max1 t_or1 t_or_max1"
).split()
SCAN_NUMERIC_COLUMNS = [
    "t_atm",
    "humidity",
    "distance",
    "t_offset1",
    *SKIN_TEMPERATURE_COLUMNS,
]
ORAL_TEMPERATURE_COLUMNS = ["aveoralf", "aveoralm"]
HOUSING_FEATURES = (
    "longitude latitude housing_median_age total_rooms total_bedrooms population households median_income"
).split()
TOWN_COLUMNS = "zn indus chas nox rm age dis rad tax ptratio lstat medv".split()
WINE_FEATURES = (
    "fixed_acidity volatile_acidity citric_acid residual_sugar chlorides free_sulfur_dioxide total_sulfur_dioxide "
    "density ph sulphates alcohol"
).split()


def _build_schema_ddl(
    columns: list[str], default_type: str, **type_overrides: str
) -> str:
    return ", ".join(
        f"{name} {type_overrides.get(name, default_type)}" for name in columns
    )


SCHEMAS = {
    "weather_lines": "station_id BIGINT, received_at TIMESTAMP_NTZ, line STRING",
    "books": "file_name STRING, text STRING",
    "sms_lines": "line_id BIGINT, line STRING",
    "posts": "rewire_id STRING, text STRING, label_sexist STRING, label_category STRING, split STRING",
    "lexicon": "kind STRING, form STRING, lemma STRING",
    "health_survey": "respondent_id BIGINT, diabetes_binary DOUBLE, "
    + _build_schema_ddl(HEALTH_INDICATORS, "DOUBLE"),
    "heart_features": (
        "patient_id BIGINT, "
        + _build_schema_ddl(
            HEART_FEATURES, "INT", oldpeak="DOUBLE", ca="DOUBLE", thal="DOUBLE"
        )
    ),
    "heart_targets": "patient_id BIGINT, num INT",
    "thermal_scans": (
        f"scan_id BIGINT, {_build_schema_ddl(SCAN_CATEGORICAL_COLUMNS, 'STRING')}, {_build_schema_ddl(SCAN_NUMERIC_COLUMNS + ORAL_TEMPERATURE_COLUMNS, 'DOUBLE')}"
    ),
    "districts": (
        f"district_id BIGINT, {_build_schema_ddl(HOUSING_FEATURES, 'DOUBLE')}, median_house_value DOUBLE, "
        f"ocean_proximity STRING, crim DOUBLE, {_build_schema_ddl(TOWN_COLUMNS, 'DOUBLE', chas='INT', rad='INT', tax='INT')}"
    ),
    "wine_samples": f"sample_id BIGINT, color STRING, {_build_schema_ddl(WINE_FEATURES, 'DOUBLE')}, quality INT",
    "digit_images": "image_id BIGINT, split STRING, label INT, pixels ARRAY<SMALLINT>",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its schema from ``SCHEMAS``, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_images(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Read the digit images, optionally filtered by split. They compress so well that even small files need all cores."""
    images = read_table(spark, data_dir, "digit_images")
    return repartition_if_small(
        images.filter(images["split"] == split) if split else images
    )
