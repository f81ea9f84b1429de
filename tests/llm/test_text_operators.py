"""Text operators against brute-force versions; all rows are made up, odd ones included."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from haulmart.llm import class_lm, edited_pairs, line_dedup, mixing, multiset_hash, quality, simhash, warc
from haulmart.session import ensure_checkpoint_dir

ODD = [None, "", " ", "\n", "one", "one two", "ONE  two\tthree", "é \x85x ｆ", "# * $ %", "x " * 4000]


@pytest.fixture(autouse=True)
def shared_folder(spark):
    ensure_checkpoint_dir(spark)


def _docs(spark, texts, ids=None):
    """Documents with a column of a clashing name."""
    rows = [(i, t, "x", 1) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, "doc_id long, text string, n string, size long")


# Fingerprints of paragraphs


def test_fingerprints_add_up_in_any_order():
    paragraphs = ["first paragraph of some length", "second", "", "third one, which is longer than the others are"]
    text = lambda parts: multiset_hash.fingerprint("\n".join(parts))
    whole = str(text(paragraphs))
    assert str(text(paragraphs[::-1])) == whole == str(multiset_hash.Fingerprint.parse(whole))
    assert str(text(paragraphs[:2]) + text(paragraphs[2:])) == whole
    assert str(text([*paragraphs, "new"]) - text(["new"])) == whole
    assert len({str(multiset_hash.fingerprint(t)) for t in ODD[1:]}) == len(ODD) - 1
    assert str(multiset_hash.fingerprint(None)) == str(multiset_hash.fingerprint(""))


def test_likeness_of_texts_that_repeat_one_shingle_very_often():
    dashes = "-" * 40_000
    one, other = (multiset_hash.fingerprint(f"{dashes}\n{end}") for end in ("first end of the text", "another end"))
    assert one.likeness(other) > 0.99
    assert multiset_hash.Fingerprint.parse(str(one)).likeness(other) == one.likeness(other)
    assert one.likeness(multiset_hash.fingerprint("-" * 20_000)) > 0.99


@pytest.mark.parametrize("ids", [None, [5, 5, 9, -3, None, 7, 9, 100, 101, None]])
def test_edited_pairs_equal_brute_force(spark, ids):
    docs = _docs(spark, ODD, ids)
    key = lambda row: (row[0] is None, -(row[0] or 0), row[1] is not None, row[1] or "")
    rows = sorted(zip(ids or range(len(ODD)), ODD, strict=True), key=key)
    expected = []
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, following = text or "", following or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        expected.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), str(multiset_hash.fingerprint(edited))))
    got = edited_pairs.edited_report(docs, 4).select("doc_id", "n_chars", "edited_sha256", "edited_fingerprint").collect()
    assert Counter(map(tuple, got)) == Counter(expected)
    assert edited_pairs.edited_report(docs.limit(0), 4).count() == 0
    assert edited_pairs.edited_report(docs.where(F.col("doc_id") == (100 if ids else 8)), 4).count() == 1


# Mixing


def test_budget_is_met_exactly_where_it_can_be():
    rng = random.Random(1)
    for _ in range(300):
        lengths = np.array(rng.sample(range(1, 40), rng.randint(1, 6)))
        counts = np.array([rng.randint(1, 5) for _ in lengths])
        budget = rng.randrange(int((lengths * counts).sum()))
        taken = mixing.fit_budget(lengths, counts, budget)
        sums = {0}
        for length, count in zip(lengths.tolist(), counts.tolist(), strict=True):
            sums = {s + k * length for s in sums for k in range(count + 1)}
        assert (taken >= 0).all() and (taken <= counts).all()
        assert (taken * lengths).sum() <= budget
        if lengths.min() == 1 or budget in sums and len(lengths) < 3:
            assert budget - (taken * lengths).sum() <= lengths.max()
    many = np.arange(1, 500)
    assert (mixing.fit_budget(many, np.full(499, 9), 777_777) * many).sum() == 777_777


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([None, "", "a", "b", "é", "z"]), rng.randint(0, 30), "x") for i in range(600)]
    rows += [(1000 + i, "b", 7, None) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    got = mixing.mix(docs, [5.0, 2.0, 1.0], seed=3).collect()
    sizes = Counter()
    for _, source, size, _ in rows:
        sizes[source] += size
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights, targets, left = dict(zip(order, [5, 2, 1] * 2, strict=True)), {}, 1.5 * sum(sizes.values())
    while True:  # sources over their cap stop there, the others share what is left
        open_ = [s for s in order if s not in targets]
        level = left / sum(weights[s] for s in open_)
        over = [s for s in open_ if weights[s] * level > 2 * sizes[s]]
        if not over:
            targets |= {s: weights[s] * level for s in open_}
            break
        for s in over:
            targets[s] = 2.0 * sizes[s]
            left -= targets[s]
    taken = Counter()
    for r in got:
        taken[r["source"]] += r["size"] * r["copies"]
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
        assert 0 <= r["copies"] <= 2
    assert len(got) == len(rows)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in order)
    assert Counter(map(tuple, got)) == Counter(map(tuple, mixing.mix(docs.repartition(5), [5.0, 2.0, 1.0], seed=3).collect()))
    assert mixing.mix(docs.limit(0), [1.0]).count() == 0


# Quality


def test_features_equal_brute_force():
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choice("abc") for _ in range(rng.randint(1, 80))) for _ in range(200)]
    texts += ["a b\nc\na b\n \n\nc\nA b", "Ünder | ÄB! c"]
    for text in texts:
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        found = dict(zip(quality.FEATURES, quality.measure(text), strict=True))
        assert found["n_words"] == len(words) and found["n_repeat_words"] == len(repeated)
        assert found["word_chars"] == sum(len(w.decode()) for w in words)
        assert found["n_dup_lines"] == len(lines) - len(set(lines))
        assert found["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")


def test_label_model_recovers_how_rules_vote():
    rng = np.random.default_rng(5)
    truth = rng.random(50_000) < 0.85
    votes = np.stack([np.where(rng.random(50_000) < np.where(truth, bad_if_good, bad_if_bad), 0, 1) for bad_if_good, bad_if_bad in ((0.02, 0.6), (0.05, 0.7), (0.01, 0.5), (0.1, 0.8))], axis=1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    share, rates = quality.fit_label_model(patterns, counts.astype(float))
    assert abs(share - 0.85) < 0.03 and abs(rates[1, quality.BAD, quality.BAD] - 0.7) < 0.08
    verdict = quality.posterior(votes, share, rates) > 0.5
    assert (verdict == truth).mean() > 0.95


def test_quality_agrees_with_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.with_quality(docs.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))
    counts = {tuple(r)[:2]: r["count"] for r in judged.groupBy("label", F.col("quality") > quality.LEAST_QUALITY).count().collect()}
    good, bad = ({v: counts.get((label, v), 0) for v in (True, False)} for label in (1, 0))
    print(good, bad)
    assert good[True] > 0.98 * sum(good.values()) and bad[False] > 0.8 * sum(bad.values())
    assert quality.with_quality(docs.limit(0)).count() == 0


# Web archives


def test_archives_round_trip(spark, tmp_path):
    html = [None, "", "<p>a</p>", "b\r\n\r\nc", "<p>a</p>", "é", "<p>a</p>", "z" * 5000, ""]
    ids = [4, 3, 9, 8, 2, -5, 7, 2**62, None]
    pages = spark.createDataFrame([(i, None if i == 9 else f"http://h/{i} x", h, "x") for i, h in zip(ids, html, strict=True)], "page_id long, url string, html string, frame string")
    index = warc.write_archives(pages.repartition(2), f"file://{tmp_path}/w", frame_bytes=600).collect()
    frame = spark.createDataFrame(index)
    got = {r["page_id"]: r for r in warc.read_archives(frame).collect()}
    smallest = {}
    for i, h in zip(ids, html, strict=True):
        if i is not None:
            smallest[h or ""] = min(i, smallest.get(h or "", i))
    assert set(got) == set(ids)
    for i, h in zip(ids, html, strict=True):
        payload, first = (h or "").encode(), smallest[h or ""]
        repeats = i is not None and i != first
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", first) if repeats else ("response", None))
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), warc.payload_digest(payload))
        assert repeats or bytes(got[i]["payload"]) == payload
    for row in index:
        assert warc.read_record(row["path"], row["frame"], row["offset"], row["length"])["page_id"] == row["page_id"]
    assert warc.write_archives(pages.limit(0), f"file://{tmp_path}/e").count() == 0


# Shared passages


def test_archives_of_two_attempts_both_match_their_index(spark, tmp_path):
    rows = [(i, f"http://h/{i}", "page " * i) for i in range(40)]
    pages = lambda order: spark.createDataFrame(order, "page_id long, url string, html string").coalesce(1)
    indexes = [warc.write_archives(pages(order), f"file://{tmp_path}/w", frame_bytes=300).collect() for order in (rows, rows[::-1])]
    for row in indexes[0][::5] + indexes[1][::5]:
        assert warc.read_record(row["path"], row["frame"], row["offset"], row["length"])["page_id"] == row["page_id"]


def test_lines_that_recur_without_being_copied_stay(spark):
    short = ["}\n}", "Total:\n100", "- yes\n- no", "}\n\n}\nend"]  # made up, like code, a table and a dialogue
    passage = "\n".join(f"line {k} of a passage that is really copied" for k in range(4))
    texts = [f"own {i}\n{s}\nrest {i}" for i, s in enumerate(short * 2)] + [f"a\n{passage}\nb", f"c\n{passage}\nd"]
    rows = [(i, t, 1, 2, [3], "x", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, _row int, places array<int>, others string, removed_lines int")
    got = {r["doc_id"]: r for r in line_dedup.remove_repeated_chunks(docs).collect()}
    assert [got[i]["text"] for i in range(9)] == texts[:9] and got[9]["text"] == "c\nd"
    assert (got[9]["row"], got[9]["_row"], got[9]["places"], got[9]["others"], got[9]["removed_lines"]) == (1, 2, [3], "x", 4)


def test_shared_passages_go_but_for_the_first(spark):
    rng = random.Random(7)
    line = lambda n: " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(n))
    long, several = line(60), [line(8) for _ in range(30)]
    texts = ["\n".join([line(9), *middle, line(9)]) for middle in ([long], several, [long, line(5)], [line(3), *several], [line(9), line(9)])]
    docs = _docs(spark, [*texts, texts[4], None, "", "short\nshort"], [3, 1, 2, 4, 5, 5, None, 8, 9])
    got = line_dedup.remove_repeated_chunks(docs).collect()
    by_id = defaultdict(list)
    for r in got:
        by_id[r["doc_id"]].append(r)
    assert by_id[2][0]["text"] == texts[2] and long not in by_id[3][0]["text"]  # id 2 comes first
    assert by_id[3][0]["text"].split("\n") == [texts[0].split("\n")[0], texts[0].split("\n")[-1]]
    assert by_id[1][0]["text"] == texts[1]
    kept = by_id[4][0]["text"].split("\n")
    assert len([x for x in several if x in kept]) < 15 and kept[0] in texts[3] and kept[-1] == texts[3].split("\n")[-1]
    assert [r["text"] for r in by_id[5]] == [texts[4]] * 2  # a repeated row is the same document
    assert by_id[None][0]["text"] is None and by_id[8][0]["text"] == ""
    assert line_dedup.remove_repeated_chunks(docs.limit(0)).count() == 0
    assert "Python" not in line_dedup.remove_repeated_chunks(docs)._jdf.queryExecution().executedPlan().toString()


def test_short_passages_go_whole_whatever_stands_around_them(spark):
    rng = random.Random(11)
    line = lambda: " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(6))
    passages = [[line() for _ in range(n)] for n in (2, 3, 4, 4, 6, 10) for _ in range(5)]
    texts, expected = [], []
    for passage in passages:
        first, others = ["", *passage, line()], [[line(), ""], [line()], []]
        texts.append("\n".join(first))
        expected.append(texts[-1])
        for around in others:
            own = line()
            texts.append("\n".join([*around, *passage, own]))
            expected.append("\n".join([*around, own]))
    part = passages[-1][3:6]  # a part of a passage, and one that overlaps itself
    texts += ["\n".join([*part, "end"]), "\n".join(["again"] * 5)]
    expected += ["end", "again\nagain"]
    got = {r["doc_id"]: r for r in line_dedup.remove_repeated_chunks(_docs(spark, texts), least_chars=2).collect()}
    blank_gone = lambda text: [x for x in text.split("\n") if x]
    assert [blank_gone(got[i]["text"]) for i in range(len(texts))] == [blank_gone(t) for t in expected]
    assert all(got[i]["removed_lines"] == t.count("\n") - got[i]["text"].count("\n") for i, t in enumerate(texts))


# Near duplicates


def _brute_simhash(text, shingle=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(8)
    texts = list(ODD)
    for _ in range(25):
        words = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(120)]
        for _ in range(rng.randint(1, 8)):
            changed = list(words)
            changed[rng.randrange(120)] = "new"
            texts.append(" ".join(changed))
    ids = rng.sample(range(10_000), len(texts))
    prints = {i: _brute_simhash(t) for i, t in zip(ids, texts, strict=True)}
    root = {i: i for i in ids}
    for a, b in combinations(sorted(ids), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    got = simhash.near_duplicates(_docs(spark, texts, ids)).collect()
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == root


def test_links_join_all_near_fingerprints_also_in_crowded_cells(spark):
    rng = random.Random(9)
    centres = [rng.getrandbits(64) for _ in range(30)]
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    prints = {flip(c, rng.randint(0, 5)) for c in centres for _ in range(15)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    frame = spark.createDataFrame(signed, "fingerprint long")

    def groups(pairs):
        root = {p: p for p in prints}
        for a, b in pairs:
            if root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
        return root

    expected = groups((a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 3)
    for members in (50_000, 3):
        links = [(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in simhash.near_links(frame, 3, members).collect()]
        assert all((a ^ b).bit_count() <= 3 for a, b in links)
        assert groups(links) == expected


# Language model


def test_class_model_beats_single_words_on_held_out_text(spark):
    rng = random.Random(10)
    kinds = [[f"{k}{i}" for i in range(40)] for k in "abc"]
    texts = [" ".join(rng.choice(kinds[i % 3]) for i in range(rng.randint(3, 60))) for _ in range(1500)] + ODD + ["never seen before"]
    got = class_lm.score_documents(_docs(spark, texts, [*range(len(texts) - 1), None])).collect()
    counts = Counter()
    token = lambda t: [*(t or "").encode().lower().split(), b""]
    for i, t in enumerate(texts):
        if not class_lm.held_out(i if i < len(texts) - 1 else None):
            counts.update(token(t))
    total = sum(counts.values())
    scores = np.zeros(3)
    for r in got:
        words = token(texts[-1] if r["doc_id"] is None else texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
        if r["held_out"] and (r["doc_id"] or 1500) < 1500:
            scores += (len(words), base, r["score"])
    assert len(got) == len(texts)
    assert (scores[2] - scores[1]) / scores[0] > 0.3  # knowing the class saves a factor of up to three
    assert class_lm.score_documents(_docs(spark, ODD).limit(0)).count() == 0


def test_exchange_leaves_no_word_that_fits_another_class_better():
    """The mutual information of neighbouring classes, worked out anew for every single move."""
    rng = np.random.default_rng(3)
    words, size = 90, 92  # the last rows stand for all other words
    pairs = rng.poisson(rng.gamma(0.3, 2, (size, size))).astype(float)
    pairs[7] = pairs[:, 7] = 0  # a word without neighbours
    kinds = class_lm.exchange(pairs, words)

    def information(kinds):
        member = np.eye(class_lm.KINDS)[kinds]
        seen = member.T @ pairs @ member
        expected = np.outer(seen.sum(axis=1), seen.sum(axis=0)) / seen.sum()
        at = seen > 0
        return (seen[at] * np.log(seen[at] / expected[at])).sum()

    assert (kinds[:words] < class_lm.CLASSES).all() and (kinds[words:] == class_lm.CLASSES).all()
    best = information(kinds)
    for word in range(words):
        for other in range(class_lm.CLASSES):
            moved = kinds.copy()
            moved[word] = other
            assert information(moved) <= best + 1e-3
    assert (class_lm.exchange(np.zeros((5, 5)), 0) == class_lm.CLASSES).all()
