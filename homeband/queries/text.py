"""Text features of listing descriptions and their correlation with price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeband.functions.words import KEYWORDS
from homeband.operators import correlation, text, wording
from homeband.plans import analyze
from homeband.queries.sql_parts import (
    BAND_CODE,
    BAND_LIST,
    correlations_sql,
    render_each,
    ranked_correlations_sql,
)
from homeband.schema import LISTING_COLUMNS, TEXT_FEATURES
from homeband.session import new_scratch_path
from homeband.sources.tables import load, load_lexicon, repartition_if_small, table_path

_KEYWORD_COUNTS = ", ".join(
    f"len(list_intersect(lemmas, {list(keywords)}))::INT AS {group}_keyword_count"
    for group, keywords in KEYWORDS.items()
)

# Adds tokens, lemmas and the seven text features to the rows of ``texts``.
TEXT_FEATURES_CTE = rf"""
split AS (
    SELECT uid, regexp_extract_all(lower(coalesce(description, '')), '[\pL\pN_]+') AS found FROM texts
), words AS (
    SELECT uid, unnest(found) AS word, generate_subscripts(found, 1) AS place FROM split
), pieces AS (
    SELECT uid, place, unnest(halves) AS word, generate_subscripts(halves, 1) AS half FROM (
        SELECT uid, place, if(word IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna'),
                              [word[:3], word[4:]], [word]) AS halves
        FROM words
    )
), content AS (
    SELECT uid, place, half, word, coalesce(lemma, word) AS lemma
    FROM pieces ANTI JOIN stop_words USING (word) LEFT JOIN lemma_forms USING (word) WHERE length(word) >= 3
), lists AS (
    SELECT uid, list(word ORDER BY place, half) AS tokens, list(lemma ORDER BY place, half) AS lemmas
    FROM content GROUP BY uid
), tone AS (
    SELECT uid, count(*)::INT AS hits, avg(polarity) AS sentiment
    FROM words JOIN polarity_words USING (word) WHERE isfinite(polarity) GROUP BY uid
), features AS MATERIALIZED (
    SELECT *, {_KEYWORD_COUNTS}, len(list_distinct(lemmas))::INT AS unique_word_count FROM (
        SELECT texts.*, coalesce(tokens, []) AS tokens, coalesce(lemmas, []) AS lemmas,
               coalesce(hits, 0) AS hits, coalesce(sentiment, 0) AS sentiment,
               coalesce(length(description), 0)::INT AS description_length,
               coalesce(len(regexp_extract_all(description, '!')), 0)::INT AS exclamation_count
        FROM texts LEFT JOIN lists USING (uid) LEFT JOIN tone USING (uid)
    )
)"""
LISTING_FEATURES_CTE = f"texts AS (SELECT * FROM listings), {TEXT_FEATURES_CTE}"


def _listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_if_small(load(spark, sf_dir, "listings"))


def _words(spark: SparkSession, sf_dir: str) -> DataFrame:
    return text.with_words(_listings(spark, sf_dir))


def _features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return text.with_text_features(
        _listings(spark, sf_dir), load_lexicon(spark, sf_dir)
    )


def _load_vocabulary_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return text.with_vocabulary_counts(
        text.with_lemmas(_words(spark, sf_dir), load_lexicon(spark, sf_dir))
    )


def analyze_descriptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full text analysis job and return the listings with their seven text features and band code."""
    listings_path = table_path(sf_dir, "listings")
    output_path = new_scratch_path(spark, "analysis")
    return analyze.analyze_descriptions(spark, listings_path, sf_dir, output_path)[
        "described_listings"
    ]


ANALYZE_DESCRIPTIONS_SQL = f"""
WITH {LISTING_FEATURES_CTE}
SELECT {", ".join(LISTING_COLUMNS + TEXT_FEATURES)}, {BAND_CODE} AS price_numeric FROM features"""


def description_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each description into lowercase content words."""
    tokens = text.with_tokens(_words(spark, sf_dir), load_lexicon(spark, sf_dir))
    return tokens.select("uid", "tokens", F.size("tokens").alias("token_count"))


DESCRIPTION_TOKENS_SQL = f"""
WITH {LISTING_FEATURES_CTE} SELECT uid, tokens, len(tokens)::INT AS token_count FROM features"""


def description_lemmas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lemmatize the content words of each description."""
    return _load_vocabulary_counts(spark, sf_dir).select(
        "uid", "lemmas", "unique_word_count"
    )


DESCRIPTION_LEMMAS_SQL = (
    f"WITH {LISTING_FEATURES_CTE} SELECT uid, lemmas, unique_word_count FROM features"
)


def keyword_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the luxury, condition and amenity keywords in each description."""
    return _load_vocabulary_counts(spark, sf_dir).select("uid", *text.KEYWORD_COUNTS)


KEYWORD_COUNTS_SQL = f"WITH {LISTING_FEATURES_CTE} SELECT uid, {', '.join(text.KEYWORD_COUNTS)} FROM features"


def description_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each description's sentiment as the mean polarity of its words."""
    scored = text.with_sentiment(_words(spark, sf_dir), load_lexicon(spark, sf_dir))
    return scored.select("uid", "hits", "sentiment")


DESCRIPTION_SENTIMENT_SQL = (
    f"WITH {LISTING_FEATURES_CTE} SELECT uid, hits, sentiment FROM features"
)


def sentiment_with_modifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each description's sentiment with intensifiers and negation, so 'not very bright' is negative."""
    scored = text.with_modified_sentiment(
        _words(spark, sf_dir), load_lexicon(spark, sf_dir)
    )
    return scored.select("uid", "hits", "negated", "sentiment")


SENTIMENT_WITH_MODIFIERS_SQL = f"""
WITH {LISTING_FEATURES_CTE}, context AS (
    SELECT uid, polarity, lag(if(isfinite(intensity), intensity, NULL)) OVER earlier AS factor,
           lag(word, 1, '') OVER earlier AS one_back, lag(word, 2, '') OVER earlier AS two_back
    FROM words LEFT JOIN polarity_words USING (word) WINDOW earlier AS (PARTITION BY uid ORDER BY place)
), scores AS (
    SELECT uid, if(factor IS NULL, polarity, greatest(-1, least(1, polarity * factor))) AS score,
           one_back IN ('no', 'not', 'never') OR factor IS NOT NULL AND two_back IN ('no', 'not', 'never') AS turned
    FROM context WHERE isfinite(polarity)
)
SELECT uid, count(score)::INT AS hits, count(*) FILTER (turned)::INT AS negated,
       coalesce(avg(if(turned, score / -2, score)), 0) AS sentiment
FROM listings LEFT JOIN scores USING (uid) GROUP BY uid"""


def text_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the seven text features for each description."""
    return _features(spark, sf_dir).select("uid", *TEXT_FEATURES)


TEXT_FEATURES_SQL = (
    f"WITH {LISTING_FEATURES_CTE} SELECT uid, {', '.join(TEXT_FEATURES)} FROM features"
)


def text_price_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the text features by their correlation with the price band."""
    return correlation.ranked_price_correlations(
        _features(spark, sf_dir), TEXT_FEATURES
    )


TEXT_PRICE_CORRELATION_SQL = (
    f"WITH {LISTING_FEATURES_CTE} {ranked_correlations_sql('features', TEXT_FEATURES)}"
)


def text_means_by_price_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean of each text feature per price range label."""
    return correlation.means_by_label(_features(spark, sf_dir), TEXT_FEATURES)


TEXT_MEANS_BY_PRICE_RANGE_SQL = f"""
WITH {LISTING_FEATURES_CTE}
SELECT price_range, count(*) AS listing_count, {render_each("avg({name}) AS {name}", TEXT_FEATURES)}
FROM features WHERE price_range IS NOT NULL GROUP BY 1"""


def text_price_correlation_by_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate each text feature with the price band within each city."""
    return correlation.price_correlations(
        _features(spark, sf_dir).dropna(subset="city"), TEXT_FEATURES, ["city"]
    )


TEXT_PRICE_CORRELATION_BY_CITY_SQL = f"""
WITH {LISTING_FEATURES_CTE}
SELECT * FROM ({correlations_sql("features", TEXT_FEATURES, "city,")}) WHERE city IS NOT NULL"""


def keyword_prevalence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each keyword's prevalence and lift per price band."""
    return wording.keyword_prevalence(
        _listings(spark, sf_dir), load_lexicon(spark, sf_dir)
    )


_KEYWORD_ROWS = [
    {"keyword": word, "keyword_group": group}
    for group, keywords in KEYWORDS.items()
    for word in keywords
]

KEYWORD_PREVALENCE_SQL = f"""
WITH {LISTING_FEATURES_CTE}, counts AS (
    SELECT keyword, price_range, keyword_group, count(*) FILTER (keyword IN lemmas) AS mentions, count(*) AS size
    FROM (SELECT price_range, lemmas, unnest({_KEYWORD_ROWS}, recursive := true) FROM features)
    WHERE price_range IN {BAND_LIST} GROUP BY ALL
)
SELECT * EXCLUDE (size), mentions / size AS share,
       mentions / size / nullif(sum(mentions) OVER bands / sum(size) OVER bands, 0) AS lift
FROM counts WINDOW bands AS (PARTITION BY keyword)"""


def lemma_price_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate every lemma with the price band to find predictive words beyond the keyword lists."""
    return wording.lemma_price_correlation(
        _listings(spark, sf_dir), load_lexicon(spark, sf_dir)
    )


LEMMA_PRICE_CORRELATION_SQL = f"""
WITH {LISTING_FEATURES_CTE},
coded AS (SELECT uid, {BAND_CODE} AS y FROM listings WHERE price_range IN {BAND_LIST}),
sums AS (
    SELECT lemma, count(*) AS x, sum(uses)::BIGINT AS occurrences, sum(y) AS xy,
           (SELECT count(*) FROM coded) AS n, (SELECT sum(y) FROM coded) AS y1, (SELECT sum(y * y) FROM coded) AS y2
    FROM (SELECT uid, lemma, count(*) AS uses FROM content GROUP BY ALL) JOIN coded USING (uid) GROUP BY lemma
)
SELECT lemma, x AS listing_count, occurrences, xy / x AS mean_price_numeric,
       (n * xy - x * y1) / nullif(sqrt((n * x - x * x) * (n * y2 - y1 * y1)), 0) AS correlation
FROM sums"""
