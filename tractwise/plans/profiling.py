"""Exact and approximate profiling jobs for the district table and the request feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractwise.districts import (
    BAND_WIDTH,
    CATEGORY,
    INCOME,
    INCOME_BAND,
    NUMERIC_COLUMNS,
    TOWN,
    VALUE,
    with_income_band,
)
from tractwise.functions.numeric import bucket, finite_or_null
from tractwise.operators.binning import histogram, log_scale_histogram
from tractwise.operators.correlation import correlate_all
from tractwise.operators.profile import (
    count_gaps,
    count_values,
    describe,
    find_spikes,
    value_shares,
)
from tractwise.operators.sketches import (
    estimate_cardinality,
    estimate_percentiles,
    frequent_values,
)
from tractwise.plans.inputs import read_districts, read_requests

LONG_TAILED = ("total_rooms", "total_bedrooms", "population", "households")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and its counts of present and missing values."""
    return count_gaps(read_districts(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return describe(read_districts(spark, data_dir), NUMERIC_COLUMNS)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count districts per category and per town, ranked by descending frequency."""
    return count_values(read_districts(spark, data_dir), [CATEGORY, TOWN])


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of the valuation requests, to reveal inconsistent spellings."""
    return value_shares(read_requests(spark, data_dir), CATEGORY)


def income_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each income band's row count, income range and number of rows reassigned by capping."""
    agg_exprs = (
        "count(*) AS n",
        f"count_if(NOT {bucket(INCOME, BAND_WIDTH)} <=> {INCOME_BAND}) AS n_replaced",
        f"min({finite_or_null(INCOME)}) AS min_income",
        f"max({finite_or_null(INCOME)}) AS max_income",
    )
    banded_df = with_income_band(read_districts(spark, data_dir))
    return banded_df.groupBy(INCOME_BAND).agg(*map(expr, agg_exprs))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of numeric columns."""
    return correlate_all(read_districts(spark, data_dir), NUMERIC_COLUMNS)


def value_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find over-represented house values and the value cap, artefacts that a model would learn."""
    return find_spikes(read_districts(spark, data_dir), VALUE)


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each numeric column."""
    return histogram(read_districts(spark, data_dir), NUMERIC_COLUMNS)


def log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 log-scale bins for each long-tailed count column."""
    return log_scale_histogram(read_districts(spark, data_dir), LONG_TAILED)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each numeric column."""
    return estimate_percentiles(read_districts(spark, data_dir), NUMERIC_COLUMNS)


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts to identify columns suitable for one-hot encoding."""
    return estimate_cardinality(read_districts(spark, data_dir))


def approx_value_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all numeric columns at once for caps and other frequent values (at least 0.2% of rows)."""
    return frequent_values(read_districts(spark, data_dir), NUMERIC_COLUMNS)
