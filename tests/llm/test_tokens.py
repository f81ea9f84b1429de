"""Token ids, token files, word pieces and packing, against the tokenizers library and brute force."""

from __future__ import annotations

import io
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from haulmart.llm import packing, token_codes, wordpiece
from haulmart.llm.tokens import TextEncoder, tokenizer_file

ODD_TEXTS = [
    None, "", " ", "a", "  a", "a  b", "a   b", "a \n b", "a\n\n\n b ", "\n", "\t\tx\r\ny", "it's  'tis we'll", "\x1c\x1d a\x1cb",
    "a    b", "x y 　 z", "é ́e", "ΟΔΟΣ ΣΑΣ", "𝕏 👩‍👩‍👧 ½²", "<|endoftext|> x<|endoftext|>", "word " * 3000, "a" * 5000, "İstanbul x İx, ǅ; ﬁn. ² Ⅷ ೧೨ e\u0301a, \u1112\u1161 a.,b. x!?",
    "one.\nTwo two,\nthree\n four \nfive\n\nsix. \n\n seven\n", "\nx\ny", "x\n.\n.y\n's",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_whole_text(name, data_root):
    import pyarrow.parquet as pq

    path = tokenizer_file(name)
    whole = Tokenizer.from_file(path)
    texts = ODD_TEXTS + pq.read_table(os.path.join(data_root, "odd", "documents.parquet"))["text"].to_pylist()[:200]
    for max_words, lot in ((50, 1), (1_000_000, 7), (1000, 1000)):
        encoder = TextEncoder(path, max_words)
        for at in range(0, len(texts), lot):
            some = texts[at : at + lot]
            for text, found in zip(some, encoder.encode_all(some), strict=True):
                ids = whole.encode(text or "", add_special_tokens=False).ids
                assert np.frombuffer(found, "<u4").tolist() == ids, repr((text or "")[:40])


def test_names_of_special_tokens_can_be_plain_text():
    path = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    texts = ["a <|endoftext|>", "<|endoftext|>b c"]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in TextEncoder(path, plain_names=True).encode_all(texts)]
    assert found == [plain.encode(text, add_special_tokens=False).ids for text in texts]


def _read(data: bytes) -> token_codes.TokenReader:
    return token_codes.TokenReader(pa.PythonFile(io.BytesIO(data), "r"))


def test_token_file_round_trip_and_random_access(monkeypatch):
    monkeypatch.setattr(token_codes, "SEGMENT_IDS", 1000)
    rng = np.random.default_rng(1)
    docs = {i: rng.choice([3, 200, 256, 50_000, 1 << 20, 2**32 - 1], n).astype("<u4") for i, n in enumerate([0, 1, 999, 1, 2500, 700, 512, 0])}
    docs[None] = np.array([7], "<u4")
    out = io.BytesIO()
    writer = token_codes.TokenWriter(out)
    for doc_id, ids in docs.items():
        writer.add(doc_id, ids.tobytes())
    writer.close()
    reader = _read(out.getvalue())
    everything = np.concatenate(list(docs.values()))
    assert [reader.token(i) for i in range(len(everything))] == everything.tolist()
    found = [(doc_id, start, ids.tolist()) for doc_id, start, ids in reader.documents()]
    starts = np.cumsum([0, *map(len, docs.values())]).tolist()
    assert found == [(i, s, ids.tolist()) for (i, ids), s in zip(docs.items(), starts, strict=False)]
    with pytest.raises(IndexError):
        reader.token(len(everything))


def test_token_files_of_a_table(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(3, "again", "y"), (3, "again", "y"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    path = tokenizer_file("byte_bpe_50k.json")
    manifest = token_codes.write_token_files(docs, f"file://{tmp_path}/a", path, 2, 4)
    got = sorted(token_codes.read_token_files(spark, manifest).collect(), key=lambda r: r["start"])
    encoder, at = TextEncoder(path), 0
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for row, (doc_id, text, _) in zip(got, expected, strict=True):
        ids = encoder.encode_all([text])[0] + b"\2\0\0\0"
        assert (row["doc_id"], row["start"], row["n_tokens"], bytes(row["ids"])) == (doc_id, at, len(ids) // 4, ids)
        at += row["n_tokens"]
    assert token_codes.write_token_files(docs.limit(0), f"file://{tmp_path}/b", path, 2, 4) == []
    assert token_codes.read_token_files(spark, []).count() == 0


def test_piece_counts_equal_greedy_longest_match():
    first = ["a", "ab", "abc", "b", "c", "un", "want", "und"]
    later = ["a", "b", "bc", "cd", "d", "able", "ed", "bcdx", "e", "l"]
    vocabulary = {"[UNK]": 0} | {p: 1 for p in first} | {f"##{p}": 1 for p in later}
    vocabulary = {piece: k for k, piece in enumerate(vocabulary)}
    greedy = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6))
    counter = wordpiece.PieceCounter(first, later)
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abcdelunwtx"), rng.integers(1, 9))) for _ in range(5000)]
    words += ["".join(rng.choice(list("abcd"), 8)) for _ in range(5000)] + ["unwanted", "abcdx", "abcd", "ab" * 500]
    for word in words:
        assert counter.count(word) == len(greedy.encode(word).ids), word
    assert counter.count("") == 0


def test_pieces_of_a_table(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
    alphabet = {b: c for c, b in wordpiece.byte_alphabet().items()}
    rows = [(i, t, 0) for i, t in enumerate(ODD_TEXTS)]
    got = wordpiece.count_pieces(spark.createDataFrame(rows, "doc_id long, text string, n_words int"), path).collect()

    def pieces(word: bytes) -> int:
        text, at, count = "".join(alphabet[b] for b in b" " + word), 0, 0
        while at < len(text):
            at = next(end for end in range(len(text), at, -1) if text[at:end] in vocabulary)
            count += 1
        return count

    for row, (_, text, _) in zip(sorted(got), rows, strict=True):
        words = (text or "").encode().split()
        assert row["n_words"] == len(words)
        if len(text or "") < 2000:
            assert row["n_pieces"] == sum(map(pieces, words))


def test_packing_places_every_id_once(spark):
    path = tokenizer_file("word_bpe_49k.json")
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(["ore"] * int(n)), "s") for i, n in enumerate(rng.lognormal(4, 1.5, 400))]
    rows += [(1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None), (5, "again", None), (5, "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string")
    pieces = packing.pack_documents(docs, path, 2, 256).collect()
    encoder = TextEncoder(path)
    expected = sorted(encoder.encode_all([t])[0] + b"\2\0\0\0" for i, t, _ in rows if i != 5)
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["length"] == len(p["ids"]) // 4 > 0
        by_doc[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    whole = []
    for doc_id, parts in by_doc.items():
        if doc_id != 5:
            parts.sort(key=lambda p: p["start"])
            assert [p["start"] for p in parts] == np.cumsum([0, *(p["length"] for p in parts[:-1])]).tolist()
            assert sum(p["length"] for p in parts) == parts[0]["doc_tokens"]
            whole.append(b"".join(p["ids"] for p in parts))
    assert sorted(whole) == expected
    padding = 0
    for parts in sequences.values():
        parts.sort(key=lambda p: p["offset"])
        lengths = [p["length"] for p in parts]
        assert [p["offset"] for p in parts] == np.cumsum([0, *lengths[:-1]]).tolist()
        assert sum(lengths) <= 256
        padding += 0 if sum(lengths).bit_count() == 1 else 256 - sum(lengths)
    assert padding < 0.02 * sum(p["length"] for p in pieces)
    assert packing.pack_documents(docs.limit(0), path, 2, 256).count() == 0
