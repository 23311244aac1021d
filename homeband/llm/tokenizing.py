"""Tokenize documents with a ``tokenizers`` file and split them into chunks for sequence packing."""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeband.llm.batches import (
    sizes_to_offsets,
    limit_arrow_batch_size,
    matches_regex,
    slice_by_bytes,
    to_utf8_buffer,
)

ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# The split pattern of the byte-level pre-tokenizer.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Very long runs, which tiktoken handles badly, and characters whose category may differ between Unicode versions.
_UNUSUAL = r"[^ \n]{500}|[\s\pZ\x0b\x85]{500}|[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}]"

# Delimits words within one encode call: a Unicode noncharacter absent from normal text, and an out-of-vocabulary id.
_DIVIDER, _DIVIDER_ID = "\uffff", 2**31 - 1

_TEXT_BYTES_AT_ONCE = 1 << 20
_REMEMBERED_BYTES = 1536 << 10


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` JSON file, serialized with the job so that executors need no local copy.

    For a plain byte-level BPE, ``ranks`` holds the same vocabulary for tiktoken, which produces the same ids several
    times faster. Texts with special tokens or unusual runs, and all other tokenizer types, fall back to ``tokenizers``.
    """

    definition: str
    ranks: dict[bytes, int] | None
    added_tokens: tuple[str, ...]

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read the tokenizer file on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        return cls(
            definition,
            _merge_ranks(config),
            tuple(token["content"] for token in config["added_tokens"]),
        )

    def encoder(self) -> Callable[[pa.Array], list[np.ndarray]]:
        """Return a function, for use within one task, that encodes texts to token ids without adding special tokens."""
        fast_encoder = self.ranks and _WordEncoder(self.ranks)
        fallback_pattern = "|".join([_UNUSUAL, *map(re.escape, self.added_tokens)])
        fallback_tokenizer = None

        def encode_fallback(text: pa.Scalar) -> np.ndarray:
            nonlocal fallback_tokenizer
            if fallback_tokenizer is None:
                fallback_tokenizer = tokenizers.Tokenizer.from_str(self.definition)
                fallback_tokenizer.no_truncation()
                fallback_tokenizer.no_padding()
            return np.array(
                fallback_tokenizer.encode(text.as_py(), add_special_tokens=False).ids,
                ID_TYPE,
            )

        def encode(texts: pa.Array) -> list[np.ndarray]:
            fast_mask = ~matches_regex(texts, fallback_pattern) & bool(fast_encoder)
            fast_ids = iter(
                fast_encoder.encode(texts.filter(fast_mask)) if fast_mask.any() else ()
            )
            return [
                next(fast_ids) if use_fast else encode_fallback(text)
                for text, use_fast in zip(texts, fast_mask)
            ]

        return encode


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, separator_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append ``separator_id``, and split the result only if it exceeds ``capacity``.

    Returns one row per chunk: ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` as little-endian unsigned 32-bit integers. Only a document's first chunk can be shorter than
    ``capacity``. A null or empty text yields just the separator. Rows with a null ``doc_id`` and duplicate rows are
    chunked like any other row. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer = TokenizerFile.read(tokenizer_path)
    separator = np.array([separator_id], ID_TYPE)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _TEXT_BYTES_AT_ONCE):
                encoded = encode(batch["text"][rows].fill_null(""))
                ids = np.concatenate(
                    [part for text_ids in encoded for part in (text_ids, separator)],
                    dtype=ID_TYPE,
                )
                yield _build_piece_batch(
                    batch["doc_id"][rows],
                    np.array([len(x) + 1 for x in encoded]),
                    ids,
                    capacity,
                )

    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).mapInArrow(tokenize, PIECE_SCHEMA)


class _WordEncoder:
    """Encodes each distinct word once and keeps the results in a bounded cache between calls."""

    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = tiktoken.Encoding(
            "file",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={_DIVIDER: _DIVIDER_ID},
        )
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text.

        Texts are split where a space follows a visible ASCII character, as no byte-level token spans that boundary.
        """
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
        )
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary).astype(np.int32)
        cache_idx = self._learn(
            pa.StringArray.from_buffers(
                len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
            )
        )

        ends = np.flatnonzero(self._ids == _DIVIDER_ID)
        sizes = (np.diff(ends, prepend=-1) - 1)[cache_idx]
        token_offsets = sizes_to_offsets(sizes)
        ids = self._ids[
            np.repeat(ends[cache_idx] - token_offsets[1:], sizes)
            + np.arange(token_offsets[-1])
        ]
        return np.split(ids, token_offsets[np.searchsorted(starts, text_offsets[1:-1])])

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), np.zeros(0, ID_TYPE)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, then return the cache index of each word."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        delimited, _ = to_utf8_buffer(
            pc.binary_join_element_wise(dict_array.dictionary[n_cached:], _DIVIDER, "")
        )
        new_ids = self._encoding.encode_to_numpy(
            delimited.tobytes().decode(), allowed_special="all"
        )
        self._words, self._ids = dict_array.dictionary, np.concatenate(
            [self._ids, new_ids]
        )
        return dict_array.indices[n_cached:].to_numpy()


def _build_piece_batch(
    doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-sizes // capacity)
    doc_idx = np.repeat(np.arange(len(sizes)), chunk_counts)
    chunk_idx = np.arange(len(doc_idx)) - sizes_to_offsets(chunk_counts)[doc_idx]
    end = sizes[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
    start = np.maximum(end - capacity, 0)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(end - start) * ID_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
        pa.binary()
    )
    columns = [
        doc_ids.take(doc_idx),
        chunk_idx.astype(np.int32),
        start,
        end - start,
        packed_ids,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids follow its merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    extras = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    extras += [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        extras
    ):
        return None

    # The byte-level alphabet: printable bytes map to themselves, and the rest to code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    byte_decoder = {byte: byte for byte in printable} | dict(
        enumerate(non_printable, start=256)
    )
    merged = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    ids = {
        token: model["vocab"].get(token) for token in [*map(chr, byte_decoder), *merged]
    }
    if None in ids.values() or np.any(np.diff([ids[token] for token in merged]) <= 0):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in ids.items()
    }
