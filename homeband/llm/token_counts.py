"""Count greedy WordPiece tokens in linear time, without materializing the pieces.

The automaton follows Song et al., "Fast WordPiece Tokenization" (2021): a vocabulary trie in which each node stores
a failure link, followed when the next character has no edge, and the number of pieces emitted by following it.
No character is read twice. Counting takes one pass over the texts with no shuffle.
"""

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeband.llm.batches import Tokens, map_texts
from homeband.llm.frames import expand_struct

WORD_START = " "

_ROOT = 0
_DEAD_END = -1


def read_vocabulary(path: str) -> list[str]:
    """Read the pieces of a SentencePiece ``.model``, or of a text file with one per line and ``##`` on continuations.

    Word-initial pieces are returned with a ``WORD_START`` prefix. The file is read on the driver.
    """
    if not path.endswith(".model"):
        lines = filter(None, Path(path).read_text(encoding="utf-8").split("\n"))
        return [
            line[2:] if line.startswith("##") else WORD_START + line for line in lines
        ]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    regular_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    return [
        model.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", WORD_START)
        for i in regular_ids
    ]


@dataclass(frozen=True)
class PieceAutomaton:
    """A trie storing each node's ``edges``, ``failure`` link and number of pieces ``popped`` by following that link."""

    edges: list[dict[str, int]]
    failure: list[int]
    popped: list[int]

    @classmethod
    def of(cls, vocabulary: Iterable[str]) -> "PieceAutomaton":
        """Build the automaton from a vocabulary in the format returned by ``read_vocabulary``."""
        edges, terminal_nodes = [{}], set()
        for piece in filter(None, vocabulary):
            node = _ROOT
            for character in piece:
                if character not in edges[node]:
                    edges[node][character] = len(edges)
                    edges.append({})
                node = edges[node][character]
            terminal_nodes.add(node)

        failure = [_DEAD_END] * len(edges)
        popped = [0] * len(edges)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure[node], popped[node] = _ROOT, 1
                    continue
                fallback, count = failure[parent], popped[parent]
                while fallback != _DEAD_END and character not in edges[fallback]:
                    fallback, count = failure[fallback], count + popped[fallback]
                if fallback != _DEAD_END:
                    failure[node], popped[node] = edges[fallback][character], count
        return cls(edges, failure, popped)

    def length(self, word: str) -> int:
        """Return the number of longest-match-first pieces in ``word``, or 0 if it cannot be tokenized that way."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        node, count = _ROOT, 0
        for character in WORD_START + word:
            while (next_node := edges[node].get(character)) is None:
                count += popped[node]
                node = failure[node]
                if node == _DEAD_END:
                    return 0
            node = next_node
        while node > _ROOT:
            count += popped[node]
            node = failure[node]
        return count if node == _ROOT else 0

    def count_pieces(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Count words, tokens and unknown tokens per text. Each distinct word in the batch is processed once."""
        words = Tokens.split(texts)
        piece_counts = np.fromiter(
            map(self.length, words.vocabulary.to_numpy(zero_copy_only=False)), np.int64
        )
        return {
            "n_words": words.counts,
            "n_tokens": words.totals(np.maximum(piece_counts, 1)),
            "n_unknown": words.totals(piece_counts == 0),
        }


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add the ``n_words``, ``n_tokens`` and ``n_unknown`` counts of each row's full text.

    A word that cannot be tokenized counts as one unknown token. There is no limit on text or word length. All counts
    are 0 for a null or empty text. Rows are processed independently, so duplicates are preserved and empty input gives
    empty output. Other columns, including nulls, pass through unless they share a name with a count column.
    """
    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return expand_struct(
        docs,
        map_texts(F.col("text"), PieceAutomaton.of(vocabulary).count_pieces, schema),
    )
