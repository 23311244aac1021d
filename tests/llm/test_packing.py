import zlib
from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from homeband.llm import queries, tokenizing
from homeband.llm.packing import Evolution, Island, assemble_sequences, pack_pieces
from homeband.llm.tables import load, tokenizer_path
from homeband.llm.tokenizing import TokenizerFile, tokenize_and_chunk
from homeband.session import create_local_dataframe
from tests.comparing import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    preserves_conflicting_columns,
    with_conflicting_columns,
)


def expected_pieces(rows, capacity=2048):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.SEQUENCE_TOKENIZER))
    for doc_id, text, *_ in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        end_offsets = sorted(range(len(token_ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def count_sequences(rows, capacity=2048):
    """Count the sequences, asserting that each is contiguous and fits within ``capacity``."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
    rng = Random(8)
    fragments = [
        *"  \n\t\r'.!0é中\x00\x85\u00a0\u2028",
        "'s",
        "'LL",
        "the",
        "\U0001f600",
        "e\u0301",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    texts += ["a" * 30_000, " " * 30_000 + "a", "\U000e0080's", "ab" * 240]

    encode = TokenizerFile.read(tokenizer_path(name)).encoder()
    encoded = [
        ids
        for start in range(0, len(texts), 200)
        for ids in encode(pa.array(texts[start : start + 200]))
    ]

    expected = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids.tolist() for ids in encoded] == [encoding.ids for encoding in expected]


def test_crossover_inherits_fullest_donor_bins_and_assigns_each_piece_once():
    lengths = np.array([6, 6, 6, 6, 5, 4, 4, 4, 4, 3])
    recipient = np.arange(10, dtype=np.int32)
    donor = np.array([0, 1, 2, 3, 4, 3, 2, 1, 0, 4], np.int32)

    child = Island(lengths, 10, np.random.default_rng(0)).crossover(recipient, donor)

    assert sorted(np.bincount(child, lengths)) == [3, 5, 10, 10, 10, 10]
    assert child[:4].tolist() == child[8:4:-1].tolist()


def test_evolution_beats_best_fit_decreasing_on_adversarial_input(spark):
    rng = Random(9)
    pairs = [(rng.randint(380, 490), rng.randint(250, 255)) for _ in range(120)]
    pieces_df = create_local_dataframe(
        spark, [[n] for a, b in pairs for n in (a, b, 1000 - a - b)], "length bigint"
    )

    baseline_count, evolved_count = (
        count_sequences(
            pack_pieces(pieces_df, 1000, Evolution(children=n)).collect(), 1000
        )
        for n in (0, 300)
    )

    assert 120 <= evolved_count <= baseline_count - 3


def test_shards_equal_length_pieces_and_leaves_invalid_lengths_unassigned(spark):
    pieces_df = create_local_dataframe(
        spark, [[256]] * 4000 + [[None], [0], [2049]], "length bigint"
    )

    rows = pack_pieces(pieces_df, evolution=Evolution(shard_pieces=500)).collect()

    assert 500 <= count_sequences(row for row in rows if row.length == 256) <= 509
    assert {row[1:] for row in rows if row.length != 256} == {(None, None)} and len(
        rows
    ) == 4003


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    pieces_df = tokenize_and_chunk(
        docs, tokenizer_path(queries.SEQUENCE_TOKENIZER), capacity=512
    )

    packed_df = pack_pieces(pieces_df, capacity=512)

    rows = packed_df.collect()
    sequences = collect_by_key(assemble_sequences(packed_df), "sequence_id", "ids")
    unpacked = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in rows
    ]
    assert sort_rows(unpacked) == sort_rows(expected_pieces(EDGE_CASE_ROWS, 512))
    assert count_sequences(rows, 512) == len(sequences)


def test_handles_conflicting_columns_and_empty_input(spark):
    pieces_df = (
        with_conflicting_columns(spark.range(1, 9))
        .drop("length")
        .withColumnRenamed("id", "length")
    )

    assert preserves_conflicting_columns(pack_pieces(pieces_df), "length", "offset")
    assert pack_pieces(
        tokenize_and_chunk(
            documents(spark, []), tokenizer_path(queries.SEQUENCE_TOKENIZER)
        )
    ).isEmpty()


def test_query_packs_all_tokens_with_minimal_unused_capacity(spark, tables):
    expected = list(expected_pieces(load(spark, tables, "documents").collect()))

    rows = queries.packed_pieces(spark, tables).collect()

    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert count_sequences(rows) < sum(row.length for row in rows) / 2048 + 2
