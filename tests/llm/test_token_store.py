"""Round trips of the boundary code and of the token files."""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemart.llm import text_ids, token_store
from tidemart.llm.elias_fano import Boundaries, encode
from tidemart.llm.queries import token_files

FILE = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(str(FILE))
ENCODER = text_ids.TextEncoder(FILE.read_text())


@given(st.lists(st.integers(0, 1 << 40), max_size=900))
@settings(max_examples=80, deadline=None)
def test_boundaries_round_trip(values):
    values = sorted(values)
    code = encode(np.asarray(values, dtype=np.uint64))
    read = Boundaries(code)
    assert read.all().tolist() == values
    assert [read.select(i) for i in range(0, len(values), 7)] == values[::7]


def test_boundaries_are_small():
    values = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    assert len(encode(values)) * 8 < 13 * len(values)


def expected(rows):
    """rows: (id, text) in order."""
    tokenizer, start, out = Tokenizer.from_file(str(FILE)), 0, []
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((i, start, len(ids), zlib.crc32(np.asarray(ids, dtype="<u4"))))
        start += len(ids)
    return out


def test_odd_texts_and_ids(spark, documents, tmp_path):
    texts = ["", None, " ", "  two  spaces ", "tab\tand\nline", "<|endoftext|> in <|endoftext|>", "naïve Ünï 東京 🙂 x", "a" * 5000,
             " lead", "trail ", "it's 12 o'clock", "one"] + [f"filler {i} text" for i in range(40)]
    docs = documents(texts + [(None, "no id", None, None, None), (3, "  two  spaces ", None, None, None)])
    token_store.write_tokens(docs, str(tmp_path / "ids"), FILE.read_text(), 2)
    got = sorted(map(tuple, token_store.read_documents(spark, str(tmp_path / "ids")).collect()), key=lambda r: r[1])
    rows = [(None, "no id"), *enumerate(texts)]
    rows.insert(5, (3, "  two  spaces "))
    assert got == expected(rows)
    block = spark.read.parquet(str(tmp_path / "ids")).where("array_contains(doc_ids, 11)").first()
    ids = token_store.read_ids(block, block["doc_ids"].index(11))
    assert Tokenizer.from_file(str(FILE)).decode(ids[:-1].tolist()) == "one" and ids[-1] == 2


def test_empty_table(spark, documents, tmp_path):
    token_store.write_tokens(documents([]), str(tmp_path / "ids"), FILE.read_text(), 2)
    assert token_store.read_documents(spark, str(tmp_path / "ids")).collect() == []


def test_corpus(spark, corpus_dir, corpus):
    got = sorted(map(tuple, token_files(spark, corpus_dir).collect()))
    assert got == expected(sorted(corpus.items()))


def whole(text):
    return TOKENIZER.encode(text, add_special_tokens=False).ids


def coded(encoder, text):
    return np.frombuffer(encoder.encode(text), dtype="<u4").tolist()


@given(st.text(st.sampled_from("abLs1\xbd\xe9\u6771 \t\n\r\x00\x1c\x85\xa0\u180e\u200b\u3000.,'\u2019-<|>_\u0301\U0001f642\U0001d400\U0001d7d9\u1c89\U0003fc3f"), max_size=30) | st.text(max_size=30))
@settings(max_examples=500, deadline=None)
def test_words_give_the_ids_of_the_whole_text(text):
    assert coded(ENCODER, text) == whole(text)


def test_every_character_is_cut_as_the_tokenizer_cuts_it():
    groups = defaultdict(list)
    for char in map(chr, range(0xE0000)):
        if unicodedata.category(char) not in ("Cn", "Cs", "Co"):
            groups[char > "\uffff", unicodedata.category(char)].append(char)
    for chars in groups.values():
        for i in range(0, len(chars), 1000):
            text = "".join(f"a{c}a1{c}1.{c}. {c} {c}" for c in chars[i:i + 1000])
            assert coded(ENCODER, text) == whole(text), (chars[i], i)


def test_repeated_words_are_encoded_once():
    encoder, sent = text_ids.TextEncoder(FILE.read_text()), []
    tokenize = encoder.tokenize_word
    encoder.tokenize_word = lambda word: sent.append(word) or tokenize(word)
    texts = [f"the same words, again and again {i % 7}" for i in range(200)]
    assert [coded(encoder, t) for t in texts] == [whole(t) for t in texts]
    assert len(sent) == len(set(sent)) == 6 + 7


def test_known_words_are_bounded(monkeypatch):
    monkeypatch.setattr(text_ids, "KNOWN_WORDS", 10)
    encoder = text_ids.TextEncoder(FILE.read_text())
    text = " ".join(f"w{i % 23}" for i in range(300)) + " " + "x" * 500
    assert coded(encoder, text) == whole(text)
    assert len(encoder) <= 10 and max(map(len, encoder)) <= text_ids.WORD_CHARS


def test_tokenizers_of_another_kind_get_whole_texts():
    spec = json.loads(FILE.read_text())
    spec["normalizer"] = {"type": "Lowercase"}
    spec["pre_tokenizer"]["add_prefix_space"] = True
    changed = json.dumps(spec)
    text = "One TWO  three"
    assert coded(text_ids.TextEncoder(changed), text) == Tokenizer.from_str(changed).encode(text, add_special_tokens=False).ids != whole(text)
