"""Queries for description scores from an external language service."""

from pyspark.sql import DataFrame, SparkSession

from homeband.operators import enrichment
from homeband.operators.correlation import ranked_price_correlations
from homeband.operators.enrichment import (
    PROMPT_SUFFIX,
    PROMPT_PREFIX,
    REPLY_SCORES,
    SCORE_KEYS,
)
from homeband.operators.text import with_text_features
from homeband.plans import analyze
from homeband.queries.sql_parts import BAND_CODE, render_each, ranked_correlations_sql
from homeband.queries.text import LISTING_FEATURES_CTE
from homeband.schema import TEXT_FEATURES
from homeband.session import new_scratch_path
from homeband.sources.tables import load, load_lexicon, repartition_if_small, table_path

_SCORE = """
    CASE WHEN json_type(body, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (body ->> '$.{name}')::DOUBLE
         WHEN body IS NOT NULL AND json_type(body, '$.{name}') IS NULL THEN 0 END AS reply_{name}"""
_REPLIES_CTE = f"""
replies AS (
    SELECT call_id, uid, called_at, body IS NOT NULL AS usable, {render_each(_SCORE, SCORE_KEYS)} FROM (
        SELECT *, CASE WHEN json_valid(reply) AND regexp_matches(reply, '^\\s*\\{{') THEN reply END AS body
        FROM enrichment_replies
    )
)"""
_ENRICHED_CTE = f"""{LISTING_FEATURES_CTE}, {_REPLIES_CTE},
enriched AS (
    SELECT * FROM features LEFT JOIN (
        SELECT * FROM replies WHERE usable
        QUALIFY row_number() OVER (PARTITION BY uid ORDER BY called_at DESC, call_id DESC) = 1
    ) USING (uid)
)"""


def _load_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_if_small(load(spark, sf_dir, "enrichment_replies"))


def enrichment_prompts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the rating prompt for each listing without calling the service."""
    return enrichment.build_rating_prompts(load(spark, sf_dir, "listings"))


ENRICHMENT_PROMPTS_SQL = f"""
SELECT uid, left(coalesce(description, ''), 1000) AS excerpt, coalesce(length(description), 0) > 1000 AS truncated,
       '{PROMPT_PREFIX}' || excerpt || '{PROMPT_SUFFIX}' AS prompt
FROM listings"""


def parse_enrichment_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the three scores from each raw reply, distinguishing malformed replies from missing keys."""
    scored = enrichment.with_reply_scores(_load_replies(spark, sf_dir))
    return scored.select("call_id", "uid", "usable", *REPLY_SCORES)


PARSE_ENRICHMENT_REPLIES_SQL = (
    f"WITH {_REPLIES_CTE} SELECT * EXCLUDE (called_at) FROM replies"
)


def pending_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return listings with no usable reply, which a resumed rating run still needs to process."""
    return enrichment.get_unrated_listings(
        load(spark, sf_dir, "listings").select("uid"), _load_replies(spark, sf_dir)
    )


PENDING_ENRICHMENT_SQL = f"""
WITH {_REPLIES_CTE}
SELECT uid, count(call_id) AS attempts, max(called_at) AS last_called_at
FROM listings LEFT JOIN replies USING (uid) GROUP BY uid HAVING count(*) FILTER (usable) = 0"""


def analyze_descriptions_enriched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the text analysis job with the recorded ratings and return each listing's ten features."""
    listings_path = table_path(sf_dir, "listings")
    replies_path = table_path(sf_dir, "enrichment_replies")
    tables = analyze.analyze_descriptions(
        spark, listings_path, sf_dir, new_scratch_path(spark, "analysis"), replies_path
    )
    return tables["described_listings"].select(
        "uid", "price_range", "price_numeric", *TEXT_FEATURES, *REPLY_SCORES
    )


ANALYZE_DESCRIPTIONS_ENRICHED_SQL = f"""
WITH {_ENRICHED_CTE}
SELECT uid, price_range, {BAND_CODE} AS price_numeric, {", ".join(TEXT_FEATURES + REPLY_SCORES)} FROM enriched"""


def enriched_price_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the three service scores and seven text features by their correlation with price."""
    text_features = with_text_features(
        repartition_if_small(load(spark, sf_dir, "listings")),
        load_lexicon(spark, sf_dir),
    )
    enriched = enrichment.with_ratings(text_features, _load_replies(spark, sf_dir))
    return ranked_price_correlations(enriched, TEXT_FEATURES + REPLY_SCORES)


ENRICHED_PRICE_CORRELATION_SQL = f"""
WITH {_ENRICHED_CTE} {ranked_correlations_sql("enriched", TEXT_FEATURES + REPLY_SCORES)}"""
