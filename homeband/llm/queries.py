"""Queries that run each corpus operator on a folder of tables, with DuckDB reference SQL where SQL can express them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeband.llm import (
    mixing,
    near_duplicates,
    packing,
    pii,
    secret_scan,
    token_counts,
    tokenizing,
    top_k,
)
from homeband.llm.quality_classifier import QualityClassifier
from homeband.llm.quality_rules import QualityRules
from homeband.llm.shingles import SimilarityConfig
from homeband.llm.spans import format_spans
from homeband.llm.tables import load, tokenizer_path
from homeband.llm.text_statistics import text_statistics
from homeband.llm.toxicity import ToxicityModel
from homeband.session import staged
from homeband.sources.tables import repartition_if_small

SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_TOKENIZER = "byte_bpe_50k.json"
WORD_PIECES = "piece_bpe_32k.model"


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled per document, with cyclic source weights 1, 2, 3 and a corpus-sized word budget."""
    docs = load(spark, folder, "documents")
    mix = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.shares(docs).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of those matched by the base patterns."""
    tagger = secret_scan.SecretTagger.for_corpus(load(spark, folder, "documents"))
    return _build_span_report(
        secret_scan.find_secrets(_load_texts(spark, folder), tagger),
        secret_scan.BASE_PATTERNS,
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, quantized to steps of 1/64."""
    vectors = load(spark, folder, "embeddings").select(
        "vec_id", top_k.quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_k.top_k_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's score and ``kept`` flag from the weakly supervised quality classifier."""
    docs = _load_texts(spark, folder)
    return QualityClassifier.fit(docs).score(docs).select("doc_id", "score", "kept")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed rules and the isolation forest."""
    stats_df = staged(text_statistics(_load_texts(spark, folder)).drop("text"))
    scored = QualityRules.fit(stats_df, load(spark, folder, "labels")).judge(stats_df)
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on an 80% split of the document ids."""
    model = ToxicityModel.fit(
        load(spark, folder, "documents"),
        load(spark, folder, "labels").filter(~_is_holdout()),
    )
    return model.score(_load_texts(spark, folder)).select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a similarity threshold of 0.85."""
    return near_duplicates.find_duplicates(
        _load_texts(spark, folder), SimilarityConfig(width=3, threshold=0.85)
    ).membership()


def word_piece_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy word-piece tokens and unknown words in each document."""
    vocabulary = token_counts.read_vocabulary(
        tokenizer_path(WORD_PIECES, tokenizer_dir)
    )
    return token_counts.count_tokens(_load_texts(spark, folder), vocabulary).drop(
        "text"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in packed 2,048-token sequences, with a checksum instead of token ids."""
    chunks = tokenizing.tokenize_and_chunk(
        _load_texts(spark, folder), tokenizer_path(SEQUENCE_TOKENIZER, tokenizer_dir)
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of its email, IP address, card and phone spans."""
    kinds = [recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.base]
    return _build_span_report(pii.find_pii(_load_texts(spark, folder)), kinds)


def _load_texts(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(load(spark, folder, "documents")).select(
        "doc_id", "text"
    )


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _build_span_report(spans_df: DataFrame, kinds: Iterable[str]) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
        "base_sha256"
    )
    return spans_df.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""
