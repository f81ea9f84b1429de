"""Token ids of whole texts, encoded inside Spark tasks with a tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from itertools import islice

import numpy as np

_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_STOPS = ".,;:!?"  # a run of these after letters is always apart from them
_GROUP_CHARS = 4_000_000  # of texts whose unknown words are encoded together
_EDGE_SPACE = re.compile(f"^(?:[{_SPACE}].*|.*[{_SPACE}]|)$", re.S)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encode texts as little-endian 32-bit ids, remembering each word's ids.

    Pre-tokenizers of the BPE files used here never join characters across the
    start of a run of white space, so the ids of a text are those of its words,
    each taken with the white space before it. Words repeat, hence most are
    looked up; the unknown ones of many texts are encoded in one call. The memory
    holds at most ``max_words`` words. When it is full, the older half stays:
    words that appear early are mostly the common ones.

    A special token's name within a text is that token, as the tokenizers library
    has it, or plain text if ``plain_names`` is set.
    """

    def __init__(self, path: str, max_words: int = 500_000, plain_names: bool = False):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain_names
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._names = [] if plain_names else [token.content for token in added]
        vocabulary = self._tokenizer.get_vocab()
        self._starts, self._ends = np.zeros((2, max(vocabulary.values()) + 1), bool)
        for token, i in vocabulary.items():
            self._starts[i], self._ends[i] = token.startswith(("\u0120", "\u010a")), token.endswith("</w>")
        self._max_words = max_words
        self._words = _Memory(self._encode_word)
        self._chunks = _Memory(self._encode_chunk)

    def _encode_chunk(self, chunk: str) -> bytes:
        return array("I", self._tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()

    def _encode_word(self, word: str) -> bytes | None:
        """Ids of a word after a space, or after the line feed that it holds; None if more white space is around it."""
        on_new_line = word.startswith("\n")
        return None if _EDGE_SPACE.match(word[on_new_line:]) else self._encode_chunk(word if on_new_line else " " + word)

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id of a byte-level vocabulary stands for."""
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in printable]
        value = {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}
        vocabulary = sorted(self._tokenizer.get_vocab().items(), key=lambda entry: entry[1])
        return [bytes(value[c] for c in token) for token, _ in vocabulary]

    def _learn(self, words: set[str]) -> None:
        """Remember these unknown words. Runs of letters, the bulk of them, are encoded as one text."""
        known, parts = self._words, {}
        for word in words:
            start = word.rstrip(_STOPS)
            letters = start.removeprefix("\n")
            if letters.isalpha() and (letters.isascii() or letters.lower().isalpha()):
                parts[word] = start
        new = [start for start in set(parts.values()) if start not in known]
        if new:
            joined = (" " + " ".join(new)).replace(" \n", "\n")
            ids = np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            bounds = np.flatnonzero(self._starts[ids])
            if not len(bounds):  # the vocabulary marks ends of words, not their starts
                bounds = np.append(0, np.flatnonzero(self._ends[ids]) + 1)[:-1]
            if len(bounds) == len(new):
                data, cuts = ids.tobytes(), [*(4 * bounds).tolist(), 4 * len(ids)]
                known.update(zip(new, map(data.__getitem__, map(slice, cuts, cuts[1:])), strict=True))
        for word, start in parts.items():
            if word != start:
                known[word] = known[start] + self._chunks[word[len(start) :]]

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text; none for a null or empty one."""
        found, at = [], 0
        while at < len(texts):
            some, size = [], 0
            while at < len(texts) and size < _GROUP_CHARS:
                text = texts[at] or ""
                some.append((text, text.replace("\n", " \n").split(" ")))
                size += len(text)
                at += 1
            for memory in (self._words, self._chunks):
                memory.shrink(self._max_words)
            known = self._words
            self._learn({word for _, words in some for word in words[1:] if word not in known})
            found += [self._encode(text, words) for text, words in some]
        return found

    def _encode(self, text: str, words: list[str]) -> bytes:
        if not text:
            return b""
        if any(name in text for name in self._names):
            return self._encode_chunk(text)
        first = words[0]
        try:
            if not _EDGE_SPACE.match(first) or not first and len(words) > 1:
                start = self._chunks[first] if first else b""
                return start + b"".join(map(self._words.__getitem__, islice(words, 1, None)))
        except TypeError:  # a word is None: white space meets white space, which belongs together
            pass
        return b"".join(map(self._chunks.__getitem__, _CHUNK.findall(text)))


class _Memory(dict):
    def __init__(self, make):
        super().__init__()
        self._make = make

    def __missing__(self, key):
        value = self[key] = self._make(key)
        return value

    def shrink(self, most: int) -> None:
        """Keep the older half if there are more than ``most`` entries."""
        if len(self) > most:
            older = list(islice(self.items(), most // 2))
            self.clear()
            self.update(older)


class PieceEncoder:
    """Encode texts with a SentencePiece model, as little-endian 32-bit ids.

    Its pieces hold a space only at their start, and no line feed. So the ids of
    a text are those of its words, which are remembered as in ``TextEncoder``.
    Texts with several spaces in a row are encoded whole.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        self._max_words, self._words = max_words, _Memory(None)

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for; byte pieces are that byte, U+2581 is a space."""
        model = self._model
        pieces = map(model.id_to_piece, range(model.get_piece_size()))
        return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text, before which the model puts a space."""
        return [ids for at in range(0, len(texts), 200) for ids in self._encode_some(texts[at : at + 200])]

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        pack, known = lambda ids: array("I", ids).tobytes(), self._words
        split = [text.replace("\n", " \n").split(" ") for text in texts]
        known.shrink(self._max_words)
        new = [word for word in {word for words in split for word in words} if word and word not in known]
        for word, ids in zip(new, self._model.encode(new, num_threads=1), strict=True):
            known[word] = pack(ids[1:] if word[0] == "\n" else ids)  # a space is put before the line feed too
        whole = lambda text, words: "" in words or text[:1] == "\n"
        return [
            pack(self._model.encode(text)) if whole(text, words) else b"".join(map(known.__getitem__, words))
            for text, words in zip(texts, split, strict=True)
        ]


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The Python worker's encoder of this file; it outlives a task."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
