"""Lookup, sort, comparison and upsert jobs for the district table."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.districts import ATTRIBUTE_COLUMNS, KEY, RATIO_FEATURES, TOWN, VALUE
from tractwise.operators.checksums import checksum
from tractwise.operators.columns import separate_label, with_ratios
from tractwise.operators.keyed import (
    OUTCOME,
    outer_join_tables,
    compare_tables,
    filter_by_keys,
    unmatched_keys,
    upsert,
)
from tractwise.operators.ordering import (
    POSITION,
    head,
    slice_rows,
    with_stored_position,
)
from tractwise.operators.profile import value_shares
from tractwise.plans.inputs import read_districts, read_release, read_requests
from tractwise.session import create_local_dataframe
from tractwise.sources.storage import Folder, read_table


def features_and_label(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Separate the features from the label and drop the town, which must not be used as a feature.

    Writes ``feature_names``: the ordered lists of numeric and categorical features.
    """
    labelled = separate_label(
        read_districts(spark, data_dir), KEY, VALUE, hidden=[TOWN]
    )
    name_rows = [(labelled.numeric, labelled.categorical)]
    names_df = create_local_dataframe(
        spark, name_rows, "numeric array<string>, categorical array<string>"
    )
    Folder.for_output(spark, output).write("feature_names", names_df)
    return labelled.rows


def ratio_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive rooms and people per household and bedrooms per room (more informative than totals)."""
    ratios_df = with_ratios(read_districts(spark, data_dir), RATIO_FEATURES)
    return ratios_df.select(KEY, *(name for name, _, _ in RATIO_FEATURES))


def first_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the districts with the lowest ids."""
    return head(read_districts(spark, data_dir), [KEY], count)


def row_slice(
    spark: SparkSession, data_dir: str, start: int = 1, stop: int = 4
) -> DataFrame:
    """Return the districts at positions ``[start, stop)`` when sorted by id."""
    return slice_rows(read_districts(spark, data_dir), [KEY], start, stop)


def sort_by_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each district's position when sorted by id.

    Writes ``sorted_districts``: the full rows, globally sorted across the output files.
    """
    sorted_df = read_districts(spark, data_dir).orderBy(KEY)
    stored_df = Folder.for_output(spark, output).write("sorted_districts", sorted_df)
    return with_stored_position(stored_df, KEY).select(KEY, POSITION)


def rows_by_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the districts whose ids analysts listed in ``review_keys``.

    Writes ``unmatched_keys``: the requested ids with no matching district.
    """
    districts_df = read_districts(spark, data_dir)
    keys_df = read_table(spark, data_dir, "review_keys")
    Folder.for_output(spark, output).write(
        "unmatched_keys", unmatched_keys(districts_df, keys_df, KEY)
    )
    return filter_by_keys(districts_df, keys_df, KEY)


def align_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each town's share of the districts, revised release and requests, outer-joined on town."""
    tables = {
        "districts": read_districts(spark, data_dir),
        "revised": read_release(spark, data_dir),
        "new": read_requests(spark, data_dir),
    }
    share_dfs = (
        value_shares(df, TOWN).selectExpr(TOWN, f"share AS share_{name}")
        for name, df in tables.items()
    )
    return outer_join_tables(share_dfs, TOWN)


def features_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the revised release with the district table and report agreement per attribute."""
    districts_df = read_districts(spark, data_dir)
    release_df = read_release(spark, data_dir)
    return compare_tables(districts_df, release_df, KEY, ATTRIBUTE_COLUMNS)


def apply_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the revised release into the stored districts, with this merge's ``outcome`` per row.

    Commits a new version of ``districts``, so an interrupted run leaves the previous state intact.
    The first merge reads the input table; later ones read the latest version. The job is idempotent:
    if the release's checksum was already merged, it skips the write and returns that merge's version.
    """
    folder = Folder.for_output(spark, output)
    table_name = "districts"
    release_df = read_release(spark, data_dir)
    release_checksum = checksum(release_df)
    if (merged_df := folder.read_tagged(table_name, release_checksum)) is not None:
        return merged_df
    target_df = (
        folder.read(table_name)
        if folder.has(table_name)
        else read_districts(spark, data_dir)
    )
    return folder.write(
        table_name,
        upsert(target_df.drop(OUTCOME), release_df, KEY),
        tag=release_checksum,
    )
