"""Train/test splits and cross-validation folds for the districts, with audits by income band."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, count_if, expr

from tractwise.districts import (
    ATTRIBUTE_COLUMNS,
    INCOME_BAND,
    KEY,
    TOWN,
    with_income_band,
)
from tractwise.operators.columns import null_non_finite
from tractwise.operators.profile import audit_samples
from tractwise.operators.splits import (
    IS_TEST,
    split_by_strata,
    split_randomly,
    split_by_key_hash,
    with_folds,
)
from tractwise.plans.inputs import read_districts
from tractwise.sources.storage import Folder


def split_by_income(districts: DataFrame) -> DataFrame:
    """Add ``income_cat`` and an ``is_test`` flag stratified on it. Every model job uses this split."""
    return split_by_strata(with_income_band(districts), KEY, INCOME_BAND)


def write_split(split_df: DataFrame, folder: Folder) -> None:
    """Write the ``train`` and ``test`` tables, dropping ``income_cat`` and ``is_test``."""
    folder.write("train", split_df.filter(f"NOT {IS_TEST}").drop(INCOME_BAND, IS_TEST))
    folder.write("test", split_df.filter(IS_TEST).drop(INCOME_BAND, IS_TEST))


def audit_split(split_df: DataFrame) -> DataFrame:
    """Compute each income band's share of all rows, the stratified test set and a random test set."""
    both_splits_df = split_randomly(
        split_df.withColumnRenamed(IS_TEST, "stratified"), KEY
    )
    samples_df = both_splits_df.withColumnRenamed(IS_TEST, "random")
    return audit_samples(samples_df, INCOME_BAND, ["stratified", "random"])


def audit_leakage(split_df: DataFrame) -> DataFrame:
    """Count test rows per income band, and those that match a training row on every attribute.

    Duplicates are partially aggregated before the shuffle, avoiding a self-join and pairwise matches.
    """
    duplicate_groups = null_non_finite(split_df).groupBy(
        INCOME_BAND, *ATTRIBUTE_COLUMNS
    )
    group_counts_df = duplicate_groups.agg(
        count_if(IS_TEST).alias("n"), bool_and(IS_TEST).alias("unseen")
    )
    band_counts_df = group_counts_df.groupBy(INCOME_BAND).agg(
        expr("sum(n) AS n_test"), expr("sum(if(unseen, 0, n)) AS n_leaked")
    )
    return band_counts_df.selectExpr(
        "*", "try_divide(n_leaked, n_test) AS share_leaked"
    )


def stratified_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hold out exactly 20% of the districts, stratified by income band.

    Writes ``train`` and ``test``.
    """
    split_df = split_by_income(read_districts(spark, data_dir))
    write_split(split_df, Folder.for_output(spark, output))
    return split_df.select(KEY, INCOME_BAND, IS_TEST)


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well stratified and random test sets preserve the income band distribution."""
    return audit_split(split_by_income(read_districts(spark, data_dir)))


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test districts that duplicate a training district under another id, by income band.

    A model can memorise these rows, which biases its test error low. Missing values compare equal.
    """
    return audit_leakage(split_by_income(read_districts(spark, data_dir)))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the districts at random."""
    return split_randomly(read_districts(spark, data_dir).select(KEY), KEY)


def town_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the districts, stratified by town."""
    return split_by_strata(read_districts(spark, data_dir).select(KEY, TOWN), KEY, TOWN)


def approx_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of the districts by key hash, so assignments stay stable as the table grows."""
    banded_df = with_income_band(read_districts(spark, data_dir))
    return split_by_key_hash(banded_df.select(KEY, INCOME_BAND), KEY)


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each district a fold for 10-fold and for 5-fold cross-validation."""
    keys_df = read_districts(spark, data_dir).select(KEY)
    return with_folds(keys_df, KEY, {"fold_10": 10, "fold_5": 5})
