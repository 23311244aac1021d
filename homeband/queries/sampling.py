"""Reproducible samples, splits and folds of the listings, all with seed 42."""

from pyspark.sql import DataFrame, SparkSession

from homeband.operators import sampling
from homeband.sources.tables import load


def sample_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a random sample of exactly 1,000 listings, or all listings if there are fewer."""
    return sampling.exact_sample(load(spark, sf_dir, "listings"), 1000)


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split listings with a valid price band 80/20, with exact quotas per band."""
    return sampling.with_split_assignment(
        load(spark, sf_dir, "listings").select("uid", "price_range")
    )


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign three stratified folds for hyperparameter search and five for the final cross-validation."""
    listings = load(spark, sf_dir, "listings").select("uid", "price_range")
    return sampling.with_folds(listings, {"search_fold": 3, "final_fold": 5})
