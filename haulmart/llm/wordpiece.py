"""Word-piece token counts by a linear longest-match automaton.

Greedy longest-match-first splitting of a word is followed in one pass: a trie
of the vocabulary has a failure link per node, and with each link the number of
pieces that are complete when it is taken. Counting needs no piece to be built.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DEAD = -1


class PieceCounter:
    """Counts the pieces of a word; ``first`` pieces begin a word, ``later`` ones continue it.

    A word that cannot be split completely counts as one unknown piece.
    """

    def __init__(self, first: Iterable, later: Iterable):
        # Nodes 0 and 1 are the roots of the pieces that begin and that continue a word.
        self._next: list[dict] = [{}, {}]
        ends = {}
        for root, pieces in ((0, first), (1, later)):
            for piece in pieces:
                node = root
                for symbol in piece:
                    if symbol not in self._next[node]:
                        self._next[node][symbol] = len(self._next)
                        self._next.append({})
                    node = self._next[node][symbol]
                if node > 1:
                    ends[node] = True
        self._link, self._popped = [_DEAD] * len(self._next), [0] * len(self._next)
        queue = deque((0, 1))
        while queue:  # nodes in order of depth: a link leads to a node that is done
            parent = queue.popleft()
            for symbol, node in self._next[parent].items():
                if node in ends:
                    self._link[node], self._popped[node] = 1, 1
                else:
                    at, popped = self._link[parent], self._popped[parent]
                    while at != _DEAD and symbol not in self._next[at]:
                        popped += self._popped[at]
                        at = self._link[at]
                    if at != _DEAD:
                        self._link[node], self._popped[node] = self._next[at][symbol], popped
                queue.append(node)

    def count(self, word) -> int:
        """Pieces of one word, given as the same kind of symbols as the vocabulary."""
        node = count = 0
        for symbol in word:
            while symbol not in self._next[node]:
                count += self._popped[node]
                node = self._link[node]
                if node == _DEAD:
                    return 1
            node = self._next[node][symbol]
        while node > 1:
            count += self._popped[node]
            node = self._link[node]
        return count if node == 1 else int(node == _DEAD)


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


def counter_of_tokenizer(path: str) -> PieceCounter:
    """Automaton over a byte-level vocabulary file; pieces with a leading space begin words."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    alphabet = byte_alphabet()
    pieces = [bytes(alphabet[c] for c in piece) for piece in vocabulary if all(c in alphabet for c in piece)]
    return PieceCounter((p for p in pieces if p[:1] == b" "), (p for p in pieces if b" " not in p))


class _Lengths(dict):
    """Piece counts of the words met so far in this Python worker."""

    def __init__(self, counter: PieceCounter):
        super().__init__()
        self._counter = counter

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        count = self[word] = self._counter.count(b" " + word)
        return count


_lengths: dict[str, _Lengths] = {}


def count_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Words and greedy word pieces of each document's whole text.

    ``docs`` has doc_id and text; other columns are ignored. Words are split at
    ASCII white space and keep their case. A null or empty text has no words.
    Repeated rows each get a row; an empty table gives none.
    """

    def count(batches):
        if tokenizer not in _lengths:
            _lengths[tokenizer] = _Lengths(counter_of_tokenizer(tokenizer))
        length_of = _lengths[tokenizer].__getitem__
        for batch in batches:
            texts = (t or b"" for t in batch["text"].to_pylist())
            counts = [(len(words), sum(map(length_of, words))) for words in map(bytes.split, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([c[0] for c in counts], pa.int64()), pa.array([c[1] for c in counts], pa.int64())],
                ["doc_id", "n_words", "n_pieces"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(count, "doc_id long, n_words long, n_pieces long")
