"""Analyze the relationship between description text and price."""

from pyspark.sql import DataFrame, SparkSession

from homeband.functions.bands import band_code
from homeband.operators.correlation import means_by_label, ranked_price_correlations
from homeband.operators.enrichment import REPLY_SCORES, with_ratings
from homeband.operators.sampling import exact_sample
from homeband.operators.text import with_text_features
from homeband.schema import TEXT_FEATURES
from homeband.session import run_concurrently
from homeband.sources.listings import read_listings
from homeband.sources.outputs import replacing
from homeband.sources.tables import load_lexicon, read_table, repartition_if_small


def analyze_descriptions(
    spark: SparkSession,
    listings: str,
    dictionaries: str,
    output: str,
    replies: str | None = None,
    sample_size: int | None = None,
) -> dict[str, DataFrame]:
    """Extract features from descriptions and correlate them with price, for all listings or a random sample.

    If ``replies`` is given, the recorded scores of a rating service are added as three more features. Writes
    ``described_listings``, a CSV copy in ``described_listings_csv``, ``feature_correlations``
    (highest first) and ``feature_means`` per label.
    """
    with replacing(spark, output) as run:
        raw = read_listings(
            spark, listings, ("uid", "description", "price_range"), run.write
        )
        sampled = repartition_if_small(exact_sample(raw, sample_size))
        features_df, feature_columns = (
            with_text_features(sampled, load_lexicon(spark, dictionaries)),
            TEXT_FEATURES,
        )
        if replies is not None:
            features_df = with_ratings(
                features_df,
                repartition_if_small(read_table(spark, replies, "enrichment_replies")),
            )
            feature_columns += REPLY_SCORES

        stored = run.write(
            "described_listings",
            features_df.withColumn("price_numeric", band_code("price_range")),
        )
        run_concurrently(
            spark,
            [
                lambda: run.write_csv("described_listings_csv", stored),
                lambda: run.write_reports(
                    {
                        "feature_correlations": ranked_price_correlations(
                            stored, feature_columns
                        )
                    }
                ),
                lambda: run.write(
                    "feature_means", means_by_label(stored, feature_columns)
                ),
            ],
        )
    return run.tables
