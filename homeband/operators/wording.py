"""Measure the association between individual words and price.

Arrays are always exploded with the outer variants. For a plain explode Spark adds a filter on the
array's size and pushes it down to the scan, which would process every description twice.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeband.functions.bands import band_code, is_valid_band
from homeband.functions.words import KEYWORDS
from homeband.operators.encoding import fit_scales
from homeband.operators.lexicon import Lexicon
from homeband.operators.text import with_lemmas, with_vocabulary_counts, with_words


def keyword_prevalence(listings: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute the share of listings mentioning each keyword per band, and its lift over the overall share."""
    texts = with_vocabulary_counts(
        with_lemmas(with_words(listings.filter(is_valid_band("price_range"))), lexicon)
    )
    mention_exprs = ", ".join(
        f"struct('{keyword}' AS keyword, '{group}' AS keyword_group, "
        f"count_if(array_contains(keywords, '{keyword}')) AS mentions)"
        for group, keywords in KEYWORDS.items()
        for keyword in keywords
    )
    keyword_window = Window.partitionBy("keyword")
    share = F.expr("mentions / listings")
    overall_share = F.sum("mentions").over(keyword_window) / F.sum("listings").over(
        keyword_window
    )
    return (
        texts.groupBy("price_range")
        .agg(
            F.expr("count(*) AS listings"), F.expr(f"array({mention_exprs}) AS counts")
        )
        .select("price_range", "listings", F.inline_outer("counts"))
        .withColumns({"share": share, "lift": F.try_divide(share, overall_share)})
        .select("keyword", "price_range", "keyword_group", "mentions", "share", "lift")
    )


def lemma_price_correlation(listings: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute each lemma's frequency and the correlation between its presence and the band code.

    For a binary feature, Pearson's correlation follows from the count and mean of the listings containing
    the lemma (the point-biserial form), so listings without it never have to be visited.
    """
    encoded = listings.filter(is_valid_band("price_range")).withColumn(
        "code", band_code("price_range")
    )
    code_scale = fit_scales(encoded, ["code"])["code"]
    # Concatenate each listing's distinct lemmas (for document frequency) and all its lemmas (for term frequency).
    lemma_stats = (
        with_lemmas(with_words(encoded), lexicon)
        .withColumn("held", F.array_distinct("lemmas"))
        .selectExpr("code", "size(held) AS held", "concat(held, lemmas) AS both_lists")
        .selectExpr("code", "held", "posexplode_outer(both_lists) AS (place, lemma)")
        .groupBy("lemma")
        .agg(
            F.expr("count_if(place < held) AS listing_count"),
            F.expr("count_if(place >= held) AS occurrences"),
            F.expr("avg(code) FILTER (WHERE place < held) AS mean_price_numeric"),
        )
    )
    odds = f"try_divide(listing_count, {code_scale.rows} - listing_count)"
    correlation = F.expr(
        f"{code_scale.apply_to('mean_price_numeric')} * sqrt({odds})"
        if code_scale.std
        else "double(NULL)"
    )
    return lemma_stats.filter("listing_count > 0").withColumn(
        "correlation", correlation
    )
