"""A class-based bigram language model, trained and applied over partitioned text.

Exchange clustering puts every word into one of a fixed number of classes, and a
text's probability is that of its class transitions times that of each word
within its class.

The commonest words move one by one to the class that raises the mutual
information of neighbouring classes most, until none moves. The counts that this
needs have a fixed size. Every other word then joins the class whose neighbours
are most like its own.

Texts are numbered word by word within blocks of bounded size. The vocabulary is
spread over parts by the words' hashes; each part tells every block the counts
and classes of just the words that occur there. So no task, driver or broadcast
holds the whole vocabulary, which grows with the text, and the commonest words,
which occur in every block, are in none of the parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmart.llm.word_blocks import Block, number_words, one_row, pack, unpack

CLASSES = 64
COMMON = 1024  # words whose classes count where they stand beside another word
ROUNDS = 2  # over the whole vocabulary
EXCHANGES = 20  # at most, over the common words
ALONE = 0.1  # share of a transition's probability that ignores the class before
SIDE = COMMON + 1  # neighbours on one side of a word: the common words, and all others
KINDS = CLASSES + 1  # their classes, and one for all others
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def held_out(doc_id: int | None) -> bool:
    """One document in seven is kept from training, by the CRC-32 of its id as text."""
    return zlib.crc32(str(doc_id).encode()) % 7 == 2


class _Block(Block):
    """A block's texts, with those that are kept from training."""

    def __init__(self, row: dict):
        super().__init__(row)
        self.held_out = np.array([held_out(i) for i in self.ids])

    def bigrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Each training token with the one before it."""
        tokens = self.tokens[np.repeat(~self.held_out, self.sizes)]
        return np.concatenate([[0], tokens[:-1]]).astype(np.int64)[: len(tokens)], tokens.astype(np.int64)

    def places(self, common: list[bytes]) -> np.ndarray:
        """Each word's place among the common words, or ``COMMON``."""
        found = pc.index_in(pa.array(self.words, pa.binary()), value_set=pa.array(common, pa.binary()))
        return found.fill_null(COMMON).to_numpy().astype(np.int64)


def _commonest(blocks: DataFrame) -> list[bytes]:
    """The commonest training words, of those that are among as many first ones of some block."""

    def nominate(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row)
                n = np.bincount(block.bigrams()[1], minlength=len(block.words))
                first = np.argsort(-n, kind="stable")[:COMMON]
                yield pa.RecordBatch.from_arrays([pa.array([block.words[i] for i in first], pa.binary()), pa.array(n[first])], ["word", "n"])

    counted = blocks.mapInArrow(nominate, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r["word"]) for r in counted.where("n > 0").orderBy(F.desc("n"), "word").limit(COMMON).collect()]


def _common_pairs(blocks: DataFrame, common: list[bytes]) -> np.ndarray:
    """How often each common word, or any other, stands before each common word, or any other."""

    def count(row):
        block = _Block(row)
        place = block.places(common)
        before, word = block.bigrams()
        return np.bincount(place[before] * SIDE + place[word], minlength=SIDE * SIDE)

    return _summed(blocks, count, SIDE, SIDE)


def exchange(pairs: np.ndarray, words: int) -> np.ndarray:
    """Classes of the first ``words`` rows of ``pairs``, which counts words before words.

    The first words start one class each. Every word in turn leaves its class for
    the one where the mutual information of neighbouring classes is highest. All
    further rows stay in a class of their own, which ends the result.
    """
    size = len(pairs)
    kinds = np.where(np.arange(size) < min(words, CLASSES), np.arange(size), CLASSES)
    member = np.eye(KINDS)[kinds]
    seen = member.T @ pairs @ member
    diagonal = np.arange(CLASSES)
    info = lambda n: n * np.log(np.maximum(n, 1))
    for _ in range(EXCHANGES):
        moved = False
        for word in range(words):
            old, itself = kinds[word], pairs[word, word]
            after = np.bincount(kinds, weights=pairs[word], minlength=KINDS)
            before = np.bincount(kinds, weights=pairs[:, word], minlength=KINDS)
            after[old] -= itself
            before[old] -= itself
            seen[old] -= after
            seen[:, old] -= before
            seen[old, old] -= itself
            rows, columns = seen[:CLASSES], seen[:, :CLASSES].T
            gain = info(rows + after) - info(rows) + info(columns + before) - info(columns)
            both = seen[diagonal, diagonal]
            gain[diagonal, diagonal] = info(both + (after + before)[:CLASSES] + itself) - info(both)
            gain = gain.sum(axis=1)
            for side, more, rest in ((rows, after, before), (columns, before, after)):
                total = side.sum(axis=1) + rest[:CLASSES]  # these pairs count for a class wherever the word goes
                gain -= info(total + more.sum() + itself) - info(total)
            new = int(gain.argmax())
            if old < CLASSES and gain[new] <= gain[old] + 1e-6:
                new = old
            seen[new] += after
            seen[:, new] += before
            seen[new, new] += itself
            kinds[word] = new
            moved |= new != old
        if not moved:
            break
    return kinds


def _contexts(blocks: DataFrame, common: list[bytes]) -> DataFrame:
    """Every word of each block but the common ones, with what stands before and after it in training texts, and how often."""

    def count(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row)
                place = block.places(common)
                before, word = block.bigrams()
                left, right = place[word] == COMMON, place[before] == COMMON
                seen = np.concatenate([word[left] * 2 * SIDE + place[before[left]], before[right] * 2 * SIDE + SIDE + place[word[right]]])
                seen, times = np.unique(seen, return_counts=True)
                rest = np.flatnonzero(place == COMMON)
                ends = np.append(np.searchsorted(seen, rest * 2 * SIDE), len(seen)).astype(np.int32)
                lists = lambda values: pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rest), row["block"])), pa.array(rest.astype(np.int32)),
                     pa.array(block.words, pa.binary()).take(pa.array(rest)), lists(seen % (2 * SIDE)), lists(times)],
                    ["block", "number", "word", "context", "times"],
                )

    return blocks.mapInArrow(count, "block long, number int, word binary, context array<int>, times array<int>")


def _merge_part(table: pa.Table) -> pa.Table:
    """One part of the vocabulary: its words' contexts, and where the words occur."""
    table = table.combine_chunks()
    words = table["word"].combine_chunks().dictionary_encode()
    word = words.indices.to_numpy().astype(np.int64)
    context, times = (table[c].combine_chunks() for c in ("context", "times"))
    key = np.repeat(word, context.value_lengths().to_numpy()) * 2 * SIDE + context.flatten().to_numpy()
    key, which = np.unique(key, return_inverse=True)
    n = np.bincount(which, weights=times.flatten().to_numpy(), minlength=len(key)).astype(np.int64)
    return pa.Table.from_batches(
        [one_row(size=len(words.dictionary), word=pack(word), block=pack(table["block"].to_numpy()), number=pack(table["number"].to_numpy()), context=pack(key), times=pack(n))]
    )


class _Part:
    """A part of the vocabulary, unpacked."""

    def __init__(self, row: dict):
        self.size, self._row = row["size"], row
        key, self.times = unpack(row["context"], "<i8"), unpack(row["times"], "<i8")
        self.word, self.context = key // (2 * SIDE), key % (2 * SIDE)
        left = self.context < SIDE  # every occurrence has one word before it
        self.counts = np.bincount(self.word[left], weights=self.times[left], minlength=self.size).astype(np.int64)

    def beside(self, kinds: np.ndarray) -> np.ndarray:
        """The contexts as classes of the words before, then of those after."""
        return kinds[self.context % SIDE] + self.context // SIDE * KINDS

    def classes(self, kinds: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """For each word the class under which the classes beside it are most probable, given seen[class, class beside]."""
        beside = self.beside(kinds)
        smooth = seen + 2 * KINDS * (seen.sum(axis=0) + 1) / (seen.sum() + 2 * KINDS)
        gains = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32)
        best = np.zeros(self.size, np.int64)
        starts = np.flatnonzero(np.diff(self.word, prepend=-1))
        for at in range(0, len(starts), 1 << 14):
            some = starts[at : at + (1 << 14)]
            end = starts[at + len(some)] if at + len(some) < len(starts) else len(self.word)
            part = slice(some[0], end)
            weighed = gains[beside[part]] * self.times[part, None].astype(np.float32)
            best[self.word[some]] = np.add.reduceat(weighed, some - some[0], axis=0).argmax(axis=1)
        return best

    def places(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each block, the numbers of this part's words there, and the words."""
        word, block, number = (unpack(self._row[c], k) for c, k in (("word", "<i8"), ("block", "<i8"), ("number", "<i4")))
        order = np.argsort(block, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
            if len(some):
                yield int(block[some[0]]), number[some], word[some]


def _summed(parts: DataFrame, compute, rows: int, columns: int) -> np.ndarray:
    """The sum of the matrices that ``compute`` makes of the rows of ``parts``, added up by Spark."""

    def entries(batches):
        matrix = np.zeros(rows * columns)
        for batch in batches:
            for row in batch.to_pylist():
                matrix += compute(row).ravel()
        at = np.flatnonzero(matrix)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(matrix[at].astype(np.int64))], ["at", "n"])

    total = np.zeros(rows * columns)
    summed = parts.mapInArrow(entries, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total[summed["at"].to_numpy()] = summed["n"].to_numpy()
    return total.reshape(rows, columns)


def _cluster(parts: DataFrame, pairs: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Spread the vocabulary over the classes that the common words formed; returns seen[class, class beside]."""
    member = np.eye(KINDS)[kinds]
    classes = member.T @ pairs @ member
    common = np.hstack([classes.T, classes])[:CLASSES]
    seen = common
    for _ in range(ROUNDS - 1):

        def regroup(row, seen=seen):
            part = _Part(row)
            key = part.classes(kinds, seen)[part.word] * 2 * KINDS + part.beside(kinds)
            return np.bincount(key, weights=part.times, minlength=CLASSES * 2 * KINDS)

        seen = common + _summed(parts, regroup, CLASSES, 2 * KINDS)
    return seen


def _in_classes(
    blocks: DataFrame, parts: DataFrame, common: list[bytes], counts: np.ndarray, kinds: np.ndarray, seen: np.ndarray, sizes: np.ndarray
) -> DataFrame:
    """Each document as a sequence of classes, with what does not depend on their order.

    sizes[0] are the tokens of each class, sizes[1] its words, with one unseen
    word in the class that has the most.
    """
    tokens, words = sizes
    unseen, total = int(words.argmax()), float(sizes.sum())

    def tell(batches):
        for batch in batches:
            for row in batch.to_pylist():
                part = _Part(row)
                classes = part.classes(kinds, seen)
                classes[part.counts == 0] = unseen
                for block, number, word in part.places():
                    yield one_row(block=block, number=pack(number), count=pack(part.counts[word]), kind=pack(classes[word].astype(np.uint8)))

    def apply(texts: pa.Table, told: pa.Table) -> pa.Table:
        block = _Block(texts.to_pylist()[0])
        count, kind = np.zeros(len(block.words), np.int64), np.zeros(len(block.words), np.uint8)
        for row in told.to_pylist():
            number = unpack(row["number"], "<i4")
            count[number], kind[number] = unpack(row["count"], "<i8"), unpack(row["kind"], "u1")
        place = block.places(common)
        found = np.flatnonzero(place < COMMON)
        count[found], kind[found] = counts[place[found]], kinds[place[found]]
        ends = np.cumsum(block.sizes)
        per_text = lambda values: np.add.reduceat(values[block.tokens], ends - block.sizes)
        sequence = kind[block.tokens].tobytes()
        return pa.table(
            {
                "doc_id": pa.array(block.ids, pa.int64()),
                "held_out": pa.array(block.held_out),
                "n_tokens": pa.array(block.sizes),
                "n_known": pa.array(per_text((count > 0).astype(np.int64))),
                "base_score": pa.array(per_text(np.log10((count + 1) / total))),
                "emission": pa.array(per_text(np.log10((count + 1) / (tokens + words)[kind]))),
                "classes": pa.array([sequence[e - n : e] for e, n in zip(ends.tolist(), block.sizes.tolist(), strict=True)], pa.binary()),
            }
        )

    told = parts.mapInArrow(tell, "block long, number binary, count binary, kind binary")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, emission double, classes binary"
    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(apply, schema)


def _transitions(classes: bytes) -> np.ndarray:
    """Numbers of a text's class transitions; ``classes`` ends with the end token's class, which also comes first."""
    kinds = np.frombuffer(classes, np.uint8).astype(np.int64)
    return np.roll(kinds, 1) * CLASSES + kinds


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on six sevenths of ``docs`` (doc_id, text) and score every row's whole text.

    Scores are sums of log10 probabilities over the words and the end token.
    ``base_score`` is that of single words with one added to each count, and one
    word for all unseen ones. ``score`` is the model's; its transitions are
    smoothed towards single classes, which alone would give the base, so no word
    scores more than one below it. Null texts are empty, repeated rows are scored and counted
    each, and an empty table gives no row.
    """
    blocks = number_words(docs, lower=True).checkpoint()
    common = _commonest(blocks)
    pairs = _common_pairs(blocks, common)
    counts, kinds = pairs.sum(axis=0)[: len(common)].astype(np.int64), exchange(pairs, len(common))
    n_parts = blocks.count() + 1
    vocabulary = _contexts(blocks, common).groupBy(F.pmod(F.xxhash64("word"), F.lit(n_parts)))
    parts = vocabulary.applyInArrow(
        _merge_part, "size long, word binary, block binary, number binary, context binary, times binary"
    ).checkpoint()
    seen = _cluster(parts, pairs, kinds)

    def class_sizes(row):
        part = _Part(row)
        classes, known = part.classes(kinds, seen), part.counts > 0
        tokens = np.bincount(classes, weights=part.counts, minlength=CLASSES)
        return np.stack([tokens, np.bincount(classes[known], minlength=CLASSES)])

    in_common = kinds[: len(common)]
    sizes = _summed(parts, class_sizes, 2, CLASSES)
    sizes += np.stack([np.bincount(in_common, weights=counts, minlength=CLASSES), np.bincount(in_common, minlength=CLASSES)])
    train_tokens = int(sizes[0].sum())
    sizes[1, sizes[1].argmax()] += 1  # the unseen word
    texts = _in_classes(blocks, parts, common, counts, kinds, seen, sizes).checkpoint()

    followed = _summed(
        texts.where("not held_out").select("classes"),
        lambda row: np.bincount(_transitions(row["classes"]), minlength=CLASSES * CLASSES),
        CLASSES,
        CLASSES,
    )
    alone = sizes.sum(axis=0) / sizes.sum()
    counted = (followed + CLASSES * alone) / (followed.sum(axis=1, keepdims=True) + CLASSES)
    smoothed = (1 - ALONE) * counted + ALONE * alone
    with np.errstate(divide="ignore"):  # classes without words never occur
        weights = np.log10(smoothed).ravel()

    def score(batches):
        for batch in batches:
            scores = [float(weights[_transitions(c)].sum()) for c in batch["classes"].to_pylist()]
            total = np.array(scores) + batch["emission"].to_numpy()
            columns = [batch[c] for c in ("doc_id", "held_out", "n_tokens", "n_known")]
            columns += [pa.array(np.full(len(scores), train_tokens)), batch["base_score"], pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, [f.split(" ")[0] for f in SCORES.split(", ")])

    return texts.mapInArrow(score, SCORES)
