"""The district data model: column names, derived ratios and income bands."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tractwise.functions.numeric import capped_bucket

KEY = "row_id"
TOWN = "town_id"
INCOME = "median_income"
VALUE = "median_house_value"
CATEGORY = "ocean_proximity"

# District attributes, in the column order of the source files.
FEATURE_COLUMNS = (
    "longitude",
    "latitude",
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    INCOME,
)
NUMERIC_COLUMNS = (*FEATURE_COLUMNS, VALUE)
ATTRIBUTE_COLUMNS = (*NUMERIC_COLUMNS, CATEGORY)

ATTRIBUTE_SCHEMA = StructType(
    [
        *(StructField(name, DoubleType()) for name in NUMERIC_COLUMNS),
        StructField(CATEGORY, StringType()),
    ]
)

# Derived features, as (name, numerator, denominator).
RATIO_FEATURES = (
    ("rooms_per_household", "total_rooms", "households"),
    ("population_per_household", "population", "households"),
    ("bedrooms_per_room", "total_bedrooms", "total_rooms"),
)

# Test sets are stratified by income in bands of 1.5; the fifth band is open-ended.
INCOME_BAND = "income_cat"
BAND_WIDTH = 1.5
MAX_INCOME_BAND = 5


def with_income_band(df: DataFrame) -> DataFrame:
    """Add ``income_cat``. Null and non-finite incomes are assigned to the top band."""
    return df.withColumn(
        INCOME_BAND, expr(capped_bucket(INCOME, BAND_WIDTH, MAX_INCOME_BAND))
    )
