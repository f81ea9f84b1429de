"""Weak supervision of text quality.

Several rules each vote a document good or bad, or abstain. None is trusted
alone: expectation-maximisation over the counted vote patterns of all documents
estimates how often each rule votes which way for good and for bad documents, and
a document is rejected if, given all its votes, it is bad almost for certain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

WINDOW = 5
GOOD, BAD, ABSTAIN = 1, 0, 2
FIRST_RATES = np.array([[0.25, 0.55, 0.2], [0.01, 0.89, 0.1]])  # by truth (bad, good) and vote (bad, good, abstain)
PRIOR = 0.005
LEAST_QUALITY = 0.01  # documents go only if 99 in 100 with their votes are bad
FEATURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_letters", "n_upper", "n_shouts"
]
_SPACES, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# All but ASCII letters and the first bytes of characters beyond ASCII.
_NO_LETTERS = bytes(b for b in range(0xC0) if not chr(b).isascii() or not chr(b).isalpha())
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes]) -> int:
    """Words inside some window of five words that occurs at least twice, first occurrence included."""
    if len(words) <= WINDOW:
        return 0
    last = dict(zip(words, range(len(words)), strict=True))
    ids = np.fromiter(map(last.__getitem__, words), np.uint64, len(words))
    windows = ids[: len(ids) - WINDOW + 1].copy()
    for k in range(1, WINDOW):
        windows = (windows ^ (windows >> np.uint64(29))) * _MULTIPLIER + ids[k : len(ids) - WINDOW + 1 + k]
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def measure(text: str | None) -> tuple:
    """The features of one whole text, in the order of ``FEATURES``. Null is the empty text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split(None, 1)]
    count = lambda kind: len(data) - len(data.translate(None, kind))
    return (
        len(words),
        len(text) - count(_SPACES),
        count(_SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(set(words)),
        len(data.translate(None, _NO_LETTERS)),
        count(_CAPITALS),
        count(b"!"),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in FEATURES]))
def text_features(texts: pd.Series) -> pd.DataFrame:
    """Features of whole texts; see ``measure``."""
    return pd.DataFrame([measure(t) for t in texts], columns=FEATURES).astype("int64")


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rule_votes(f: str) -> dict[str, Column]:
    """The rules' votes, given the name of a struct column of features."""
    col = lambda name: F.col(f"{f}.{name}")
    words = F.greatest(col("n_words"), F.lit(1))
    per_word = lambda name: col(name) / words
    return {
        "length": _vote(col("n_words") < 10, col("n_words") >= 50),
        "repetition": _vote(per_word("n_repeat_words") > 0.2, per_word("n_repeat_words") < 0.05),
        "symbols": _vote(per_word("n_symbols") > 0.3, per_word("n_symbols") < 0.05),
        "repeated_lines": _vote(col("n_dup_lines") > 0.3 * col("n_lines"), col("n_dup_lines") == 0),
        "word_length": _vote(~per_word("word_chars").between(2, 15), per_word("word_chars").between(3, 10)),
        "capitals": _vote(col("n_upper") > 0.5 * col("n_letters"), col("n_upper") < 0.2 * col("n_letters")),
        "shouting": _vote(per_word("n_shouts") > 0.2, per_word("n_shouts") < 0.02),
        "letters": _vote(col("n_letters") < 0.85 * col("word_chars"), col("n_letters") > 0.9 * col("word_chars")),
        "vocabulary": _vote(per_word("n_distinct_words") < 0.2, per_word("n_distinct_words") > 0.3),
    }


def fit_label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Estimate the share of good documents and each rule's vote rates.

    ``votes`` holds one pattern per row, ``counts`` how many documents show it.
    Returns the share and rates[rule, truth, vote]. The rates start at
    ``FIRST_RATES``, which also count as if seen in a ``PRIOR`` share of the
    documents: kinds of bad text that never occur together would otherwise make
    each other's rules look useless. A rule is never taken to
    vote bad more readily for good documents than for bad ones, which keeps the
    meaning of the two classes.
    """
    n_rules = votes.shape[1]
    shown = np.stack([votes == v for v in (BAD, GOOD, ABSTAIN)], axis=2).astype(float)
    share, rates = 0.8, np.empty((n_rules, 2, 3))
    rates[:] = FIRST_RATES
    for _ in range(rounds if counts.sum() else 0):
        good = posterior(votes, share, rates)
        for truth, weight in ((GOOD, counts * good), (BAD, counts * (1 - good))):
            rates[:, truth] = np.einsum("p,pjv->jv", weight, shown) + PRIOR * counts.sum() * FIRST_RATES[truth]
            rates[:, truth] /= rates[:, truth].sum(axis=1, keepdims=True)
        turned = rates[:, BAD, BAD] < rates[:, GOOD, BAD]
        rates[turned, BAD] = rates[turned, GOOD] = rates[turned].mean(axis=1)
        share = float((counts * good).sum() + 1) / (counts.sum() + 2)
    return share, rates


def posterior(votes: np.ndarray, share: float, rates: np.ndarray) -> np.ndarray:
    """Probability that a document with each of these vote patterns is good."""
    rule = np.arange(votes.shape[1])
    good = np.log(share) + np.log(rates[rule, GOOD, votes]).sum(axis=1)
    bad = np.log(1 - share) + np.log(rates[rule, BAD, votes]).sum(axis=1)
    return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def with_quality(docs: DataFrame, text: str = "text", features: str = "quality_features", to: str = "quality") -> DataFrame:
    """Add the probability that each document is good, as column ``to``.

    ``features`` is added as a struct, or used if the table has it already. The
    model is fitted on the votes of all documents, counted by pattern: at most
    3 patterns to the power of the number of rules reach the driver. Null texts
    are empty. An empty table stays empty.
    """
    if features not in docs.columns:
        docs = docs.withColumn(features, text_features(text))
    rules = rule_votes(features)
    counted = docs.groupBy(*(v.alias(k) for k, v in rules.items())).agg(F.count("*").alias("n")).toPandas()
    share, rates = fit_label_model(counted[list(rules)].to_numpy(dtype=int).reshape(-1, len(rules)), counted["n"].to_numpy(dtype=float))
    log_odds = F.lit(float(np.log(share) - np.log(1 - share)))
    for j, vote in enumerate(rules.values()):
        gains = np.log(rates[j, GOOD]) - np.log(rates[j, BAD])
        log_odds += F.element_at(F.array(*(F.lit(float(g)) for g in gains)), vote + 1)
    return docs.withColumn(to, 1 / (1 + F.exp(-log_odds)))


def base_failed(features: str = "quality_features") -> Column:
    """Documents too short or too repetitive for any verdict: under 10 words, or over a fifth repeated."""
    return (F.col(f"{features}.n_words") < 10) | (
        100 * F.col(f"{features}.n_repeat_words") > 20 * F.col(f"{features}.n_words")
    )
