"""Document fingerprints that are sums over a document's paragraphs.

Each paragraph is hashed to a wide vector and the vectors are added modulo
powers of two. The sum does not depend on the paragraphs' order, and a paragraph
is inserted or deleted by adding or subtracting its vector. The vector has two
parts: eight 64-bit numbers from a cryptographic hash, which tell whether two
documents hold the same paragraphs, and 256 signed 32-bit counts of the
paragraph's 16-byte shingles, whose angle tells how alike two documents are.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np

EXACT = 8
COUNTS = 256
SHINGLE = 16
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio, an odd number
_EXACT_BYTES = 8 * EXACT


class Fingerprint:
    """A sum of paragraph vectors."""

    def __init__(self, exact: np.ndarray, counts: np.ndarray):
        self.exact, self.counts = exact, counts

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact + other.exact, self.counts + other.counts)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact - other.exact, self.counts - other.counts)

    def __str__(self) -> str:
        return base64.b64encode(self.exact.astype("<u8").tobytes() + self.counts.astype("<i4").tobytes()).decode()

    @staticmethod
    def parse(text: str) -> Fingerprint:
        """The fingerprint that ``str`` wrote."""
        data = base64.b64decode(text)
        return Fingerprint(
            np.frombuffer(data, "<u8", EXACT).astype(np.uint64),
            np.frombuffer(data, "<i4", COUNTS, _EXACT_BYTES).astype(np.int32),
        )

    def likeness(self, other: Fingerprint) -> float:
        """0 for texts that share nothing, up to 1 for the same paragraphs.

        The cosine of the shingle counts. Counts wrap at 2**31, more than the
        bytes that one text can have.
        """
        if np.array_equal(self.exact, other.exact):
            return 1.0
        a, b = self.counts.astype(float), other.counts.astype(float)
        norm = float(np.sqrt((a @ a) * (b @ b)))
        return min(1.0, max(0.0, float(a @ b) / norm)) if norm else 0.0


def fingerprint(text: str | None) -> Fingerprint:
    """Fingerprint of a whole text; its paragraphs end at line feeds. Null is the empty text."""
    paragraphs = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    digests = b"".join(hashlib.blake2b(p).digest() for p in paragraphs)
    exact = np.frombuffer(digests, "<u8").reshape(-1, EXACT).sum(axis=0, dtype=np.uint64)

    # A shingle ends at each byte; before a paragraph stand zero bytes, so none spans two.
    gap = b"\0" * (SHINGLE - 1)
    data = np.frombuffer(gap + gap.join(paragraphs), np.uint8)
    if len(data) < SHINGLE:
        return Fingerprint(exact, np.zeros(COUNTS, np.int32))
    rolled, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < SHINGLE:
        rolled = rolled[:-width] * np.uint64(pow(int(_MIX), width, 1 << 64)) + rolled[width:]
        width *= 2
    rolled = rolled[data[SHINGLE - 1 :] != 0]
    rolled = (rolled ^ (rolled >> np.uint64(32))) * _MIX
    signed = np.bincount((rolled >> np.uint64(55)).astype(np.int64), minlength=2 * COUNTS)
    return Fingerprint(exact, (signed[1::2] - signed[0::2]).astype(np.int32))
