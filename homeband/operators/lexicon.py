"""Word lookup tables for use in column expressions."""

import json
import zlib
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeband.functions.numbers import finite_or_null
from homeband.operators.joins import join_dimension

MAX_INLINE_ENTRIES = 100_000

_MAX_INLINE_ENTRY_BYTES = 256
_MAX_IN_LIST_ENTRIES = 1000


class WordLookup(NamedTuple):
    """Lookup expressions: ``has`` tests membership and ``value`` returns a word's value, or null if it is absent."""

    has: Callable[[Column], Column]
    value: Callable[[Column], Column]


class WordTable:
    """A lookup table from ``word`` to a non-null ``value``.

    A table with up to ``inline_entries`` short entries is inlined as a literal in the query plan, which
    avoids a shuffle. Otherwise, it is joined to the exploded words of each text.
    """

    def __init__(self, entries_df: DataFrame, inline_entries: int):
        self._entries = entries_df
        self._inline_entries = inline_entries

    def derive(
        self,
        df: DataFrame,
        output_col: str,
        words_col: str,
        build_expr: Callable[[WordLookup], Column],
    ) -> DataFrame:
        """Add ``output_col``, which ``build_expr`` computes by looking up elements of the array column ``words_col``.

        ``df`` must be unique by uid.
        """
        if self._constant is not None:
            return df.withColumn(output_col, build_expr(self._constant))
        words_df = df.select(
            "uid", F.explode(F.array_distinct(words_col)).alias("word")
        )
        matched_df = join_dimension(
            words_df, self._entries.distinct(), "word", "uid", "inner"
        )
        word_maps_df = matched_df.groupBy("uid").agg(
            F.expr("map_from_entries(collect_list(struct(word, value))) AS _listed")
        )
        row_lookup = WordLookup(
            lambda word: F.col("_listed")[word].isNotNull(),
            lambda word: F.col("_listed")[word],
        )
        joined_df = df.join(word_maps_df, "uid", "left").select(*df.columns, "_listed")
        return joined_df.withColumn(output_col, build_expr(row_lookup)).drop("_listed")

    @cached_property
    def _constant(self) -> WordLookup | None:
        """The inlined lookup, or None if too large. Spark scans maps linearly, so entries are bucketed by CRC32."""
        fits_inline = (
            f"octet_length(concat(word, string(value))) <= {_MAX_INLINE_ENTRY_BYTES}"
        )
        masked_df = self._entries.selectExpr(
            *(
                f"IF({fits_inline}, {name}, NULL) AS {name}"
                for name in ("word", "value")
            )
        )
        head = masked_df.limit(self._inline_entries + 1).toArrow()
        if head.num_rows > self._inline_entries or head["word"].null_count:
            return None

        entries = dict(zip(head["word"].to_pylist(), head["value"].to_pylist()))
        buckets: list[dict | None] = [None] * (1 << len(entries).bit_length())
        mask = len(buckets) - 1
        for word, value in entries.items():
            bucket_index = zlib.crc32(word.encode()) & mask
            buckets[bucket_index] = {**(buckets[bucket_index] or {}), word: value}
        hash_table = F.from_json(
            F.lit(json.dumps(buckets)),
            f"array<map<string, {dict(masked_df.dtypes)['value']}>>",
        )

        def get_value(word: Column) -> Column:
            return F.get(hash_table, F.crc32(word).bitwiseAND(mask).cast("int"))[word]

        if len(entries) <= _MAX_IN_LIST_ENTRIES:
            return WordLookup(lambda word: word.isin(list(entries)), get_value)
        return WordLookup(lambda word: get_value(word).isNotNull(), get_value)


class Lexicon:
    """The three lookup tables used for text features, loaded lazily by name with ``load_table``."""

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        inline_entries: int = MAX_INLINE_ENTRIES,
    ):
        self._load = load_table
        self._inline_entries = inline_entries

    @cached_property
    def stop_words(self) -> WordTable:
        return self._table("stop_words", F.lit(True))

    @cached_property
    def lemmas(self) -> WordTable:
        return self._table("lemma_forms", F.col("lemma"))

    @cached_property
    def tones(self) -> WordTable:
        """The sentiment lookup table. Each word's ``polarity`` and ``intensity`` are finite or null."""
        return self._table(
            "polarity_words",
            F.struct(
                [finite_or_null(name).alias(name) for name in ("polarity", "intensity")]
            ),
        )

    def _table(self, name: str, value: Column) -> WordTable:
        return WordTable(
            self._load(name).select("word", value.alias("value")), self._inline_entries
        )
