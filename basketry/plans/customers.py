"""Jobs: current customer dimension and customer-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import month_start
from basketry.operators import customers as cust
from basketry.operators import splits
from basketry.operators.lines import current_customers
from basketry.plans.common import customers, dated, labelled_customers
from basketry.session import new_run_dir
from basketry.sources.tables import read_parquet, read_table, write_table
from basketry.sources.schemas import CUSTOMER_PROFILES
from basketry.sources.versions import latest_version, next_version


def merge_snapshots(current: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert newer snapshots into a current-customer table.

    Per customer the row with the latest ``updated_at`` wins, so an older
    snapshot never replaces a newer one and the merge gives the same table as
    computing from all snapshots at once.
    """
    return current_customers(current.unionByName(snapshots.select(*current.columns)))


def upsert_customer_dimension(spark: SparkSession, snapshots: DataFrame, table_dir: str) -> DataFrame:
    """Merge ``snapshots`` into the versioned customer table under ``table_dir``.

    Each merge writes a new version folder; readers take the latest complete
    one. Nothing is deleted, so a failed merge leaves the previous version.
    """
    latest = latest_version(spark, table_dir)
    merged = (current_customers(snapshots) if latest is None
              else merge_snapshots(read_parquet(spark, latest), snapshots))
    version = next_version(spark, table_dir)
    write_table(merged.repartition("customer_id"), version)
    return read_parquet(spark, version)


def current_customer_profiles(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The current snapshot of every customer, upserted into ``table_dir`` or a new dimension table."""
    table_dir = table_dir or new_run_dir(spark, "customer_dimension")
    snapshots = read_table(spark, data_dir, "customer_profiles")
    return upsert_customer_dimension(spark, snapshots, table_dir).select(*CUSTOMER_PROFILES.fieldNames())


def churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of current customers per churn label."""
    return cust.churn_distribution(customers(spark, data_dir))


def churn_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers per age and churn label."""
    return cust.churn_by_age(customers(spark, data_dir))


def spend_frequency_filter(spark: SparkSession, data_dir: str, max_count: int = 100,
                           max_spent: float = 500.0) -> DataFrame:
    """Current customers inside the plotting bounds."""
    return cust.spend_frequency_filter(customers(spark, data_dir), max_count, max_spent)


def sample_cap(spark: SparkSession, data_dir: str, n: int = 100000, seed: int = 42) -> DataFrame:
    """A capped simple random sample of current customers."""
    return cust.sample_cap(customers(spark, data_dir), "customer_id", n, seed).select(
        "customer_id", "age", "churn")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers' numeric attributes scaled to zero mean, unit population stddev."""
    cols = list(cust.SCALED_ATTRIBUTES)
    scaled, _ = cust.standardize(customers(spark, data_dir).select("customer_id", *cols), cols)
    return scaled.select("customer_id", *cols)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced churn class weights."""
    return cust.class_weights(labelled_customers(spark, data_dir))


def one_hot_customer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot positions of income, app usage and engagement per current customer."""
    return cust.one_hot_positions(customers(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded random holdout of current customers."""
    return splits.train_test_split(customers(spark, data_dir).select("customer_id"),
                                   "customer_id", test, seed)


def stratified_split(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Holdout of labelled customers keeping the churn shares."""
    return splits.stratified_split(labelled_customers(spark, data_dir).select("customer_id", "churn"),
                                   "customer_id", "churn", test, seed).select("customer_id", "churn", "split")


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five stratified cross-validation folds of labelled customers."""
    return splits.kfold_assign(labelled_customers(spark, data_dir).select("customer_id", "churn"),
                               "customer_id", k, seed, label="churn").select("customer_id", "churn", "fold")


def churn_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers per scoring run and tenth of the churn score, and its change since the run before."""
    scores = read_table(spark, data_dir, "churn_scores").distinct()
    return cust.score_drift(scores, "run_date", "churn_probability")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers who buy again in each month after the month of their first purchase."""
    return cust.cohort_retention(dated(spark, data_dir).select("customer_id", month_start("sale_date").alias("month")))
