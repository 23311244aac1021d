"""Extract text features. The input has a unique ``uid`` and a ``description``; null is treated as empty."""

from itertools import chain

from pyspark.ml.feature import RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeband.functions.words import (
    KEYWORDS,
    NEGATIONS,
    WORD_PATTERN,
    filter_keywords,
    exclamation_count,
    split_contractions,
)
from homeband.operators.lexicon import Lexicon, WordLookup
from homeband.schema import TEXT_FEATURES

MIN_TOKEN_LENGTH = 3
NEGATION_FACTOR = -0.5

KEYWORD_COUNTS = tuple(f"{group}_keyword_count" for group in KEYWORDS)


def with_words(texts: DataFrame) -> DataFrame:
    """Tokenize each description into ``words``, the lowercase words in text order used by the later steps."""
    tokenizer = RegexTokenizer(
        inputCol="_text", outputCol="words", pattern=WORD_PATTERN, gaps=False
    )
    return tokenizer.transform(
        texts.withColumn("_text", F.expr("coalesce(description, '')"))
    ).drop("_text")


def with_tokens(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``tokens`` from ``words`` by splitting contractions, then removing short words and stop words."""

    def filter_tokens(stop_words: WordLookup) -> Column:
        return F.filter(
            "tokens",
            lambda word: (F.length(word) >= MIN_TOKEN_LENGTH) & ~stop_words.has(word),
        )

    tokenized = texts.withColumn("tokens", split_contractions("words"))
    return lexicon.stop_words.derive(tokenized, "tokens", "tokens", filter_tokens)


def with_lemmas(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``lemmas`` from ``words`` with a single lookup per token; out-of-vocabulary tokens are unchanged."""

    def lemmatize(lemma_lookup: WordLookup) -> Column:
        return F.transform(
            "tokens", lambda word: F.coalesce(lemma_lookup.value(word), word)
        )

    return lexicon.lemmas.derive(
        with_tokens(texts, lexicon), "lemmas", "tokens", lemmatize
    )


def with_vocabulary_counts(texts: DataFrame) -> DataFrame:
    """Add ``unique_word_count``, the distinct ``keywords`` and their count per keyword group from ``lemmas``."""
    vocabulary_columns = {
        "unique_word_count": F.size(F.array_distinct("lemmas")),
        "keywords": F.array_distinct(
            filter_keywords("lemmas", chain(*KEYWORDS.values()))
        ),
    }
    counts = {
        name: F.size(filter_keywords("keywords", keywords))
        for name, keywords in zip(KEYWORD_COUNTS, KEYWORDS.values())
    }
    return texts.withColumns(vocabulary_columns).withColumns(counts)


def with_sentiment(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``hits``, the number of ``words`` with a polarity, and ``sentiment``, their mean polarity (0 if none)."""

    def get_polarities(lookup: WordLookup) -> Column:
        return F.array_compact(
            F.transform(
                F.filter("words", lookup.has),
                lambda word: lookup.value(word)["polarity"],
            )
        )

    scored = lexicon.tones.derive(texts, "_scores", "words", get_polarities)
    return scored.withColumns(_sentiment_columns("_scores")).drop("_scores")


def with_modified_sentiment(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Like ``with_sentiment``, but apply intensifiers and negations, and count the ``negated`` matches.

    An intensifier directly before a matched word scales its polarity, clamped to [-1, 1]. A negation directly
    before the word or its intensifier then flips the score's sign and halves it.
    """

    def score_words(lookup: WordLookup) -> Column:
        def score_word(word: Column, index: Column) -> Column:
            prev_word = F.get("words", index - 1)
            second_prev_word = F.get("words", index - 2)
            polarity = lookup.value(word)["polarity"]
            intensity = lookup.value(prev_word)["intensity"]
            is_intensified = intensity.isNotNull()
            scaled = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), polarity * intensity))
            is_negated = prev_word.isin(*NEGATIONS) | (
                is_intensified & second_prev_word.isin(*NEGATIONS)
            )
            score = F.when(is_intensified, scaled).otherwise(polarity) * F.when(
                is_negated, NEGATION_FACTOR
            ).otherwise(1.0)
            score_struct = F.struct(score.alias("value"), is_negated.alias("negated"))
            return F.when(lookup.has(word) & polarity.isNotNull(), score_struct)

        return F.array_compact(F.transform("words", score_word))

    scored = lexicon.tones.derive(texts, "_scores", "words", score_words)
    negated_count = F.expr("size(filter(_scores, hit -> hit.negated))")
    return scored.withColumns(
        {**_sentiment_columns("_scores.value"), "negated": negated_count}
    ).drop("_scores")


def with_text_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the seven text features, tokenizing each description only once."""
    text_stats = texts.withColumns(
        {
            "description_length": F.expr("coalesce(length(description), 0)"),
            "exclamation_count": exclamation_count("description"),
        }
    )
    lemmatized = with_lemmas(with_sentiment(with_words(text_stats), lexicon), lexicon)
    return with_vocabulary_counts(lemmatized).select(*texts.columns, *TEXT_FEATURES)


def _sentiment_columns(scores_column: str) -> dict[str, Column]:
    sum_expr = f"aggregate({scores_column}, 0D, (so_far, score) -> so_far + score)"
    return {
        "hits": F.size(scores_column),
        "sentiment": F.expr(f"{sum_expr} / greatest(size({scores_column}), 1)"),
    }
