"""Token counts and packing against the tokenizers applied to whole texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import packing, token_counts, vocabularies

JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
COUNTER = token_counts.Counter(vocabularies.read_file(JSON), ".json")

ODD_TEXTS = [
    None,
    "",
    " ",
    "it's  two   spaces\n\n and\t tabs ",
    "a<|endoftext|>b <|endoftext|> c<|endof text|>",
    "Ünïcode  no-break 　 wide  line \x85 next \x1c sep",
    "日本語 のテキスト 🙂 👩‍👩‍👧 '  's 'll",
    "x" * 3000 + " " + "word " * 4000,
]


def whole(text):
    from tokenizers import Tokenizer

    return len(Tokenizer.from_file(JSON).encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=" \t\n  　\x85\x1c'sdl1é!<|>aZ日", max_size=40))
def test_cuts_never_change_the_count(text):
    from tokenizers import Tokenizer

    tokenizer = test_cuts_never_change_the_count.__dict__.setdefault("t", Tokenizer.from_file(JSON))
    assert COUNTER.count([text]) == [len(tokenizer.encode(text, add_special_tokens=False).ids)]
    encoder = vocabularies.rank_encoder(vocabularies.read_file(RANKS))
    parts = vocabularies.chunks(text, 3)
    assert "".join(parts) == text
    assert [i for part in parts for i in encoder.encode_ordinary(part)] == encoder.encode_ordinary(text)


def test_counts(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(1, "again", "x"), (1, "again", "x"), (None, "no id", None)]
    found = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), JSON).collect()
    expected = [(i, len((t or "").encode()), whole(t), whole(t) > 1024) for i, t, _ in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), JSON).collect() == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers_take_whole_texts(name):
    counter = token_counts.Counter(vocabularies.read_file(os.path.join(os.environ["TOKENIZER_DIR"], name)), os.path.splitext(name)[1])
    assert not counter.in_parts
    assert counter.count(["Some words here", ""])[1] == 0


def test_batches_are_balanced():
    batches = list(token_counts.balanced(["a" * n for n in (5, 5, 5, 30, 1, 1)], 10))
    assert [[len(t) for t in b] for b in batches] == [[5, 5], [5], [30], [1, 1]]


@given(st.lists(st.integers(1, 16), max_size=60))
def test_packing_is_best_fit_decreasing(lengths):
    room, expected = [], []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [r for r in room if r >= lengths[i]]
        room.append((min(fits) if fits else 16) - lengths[i])
        if fits:
            room.remove(min(fits))
    packed = packing.pack(lengths, 16)
    assert sorted(i for s in packed for i in s) == list(range(len(lengths)))
    assert sorted(16 - sum(lengths[i] for i in s) for s in packed) == sorted(room)


def test_packed_matrices_give_every_text_back(spark):
    rows = [(i, t, 0) for i, t in enumerate(ODD_TEXTS)] + [(i, f"text number {i} " * (i % 50), 0) for i in range(100, 300)] + [(None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_rows int").repartition(3)
    encoder = vocabularies.rank_encoder(vocabularies.read_file(RANKS))
    end, size = encoder.n_vocab, 256
    pieces = {}
    for row in packing.pack_tokens(docs, RANKS, size=size, rows=5).collect():
        ids = np.frombuffer(row.token_ids, "<u2")
        positions = np.frombuffer(row.positions, "<u4")
        assert len(ids) == len(positions) == row.n_rows * size == row.cu_seqlens[-1]
        for a, b, doc, start in zip(row.cu_seqlens, row.cu_seqlens[1:], row.segment_ids, row.segment_starts, strict=False):
            assert a // size == (b - 1) // size
            assert positions[a:b].tolist() == list(range(b - a))
            if start is None:
                assert set(ids[a:b].tolist()) == {end}
            else:
                pieces.setdefault(doc, []).append((start, ids[a:b].tolist()))
    texts = {}
    for doc, found in pieces.items():
        ids = [i for _, part in sorted(found) for i in part]
        assert ids[-1] == end
        texts[doc] = encoder.decode(ids[:-1])
    assert texts == {i: t for i, t, _ in rows if t}


def test_packing_nothing(spark):
    assert packing.pack_tokens(spark.createDataFrame([(1, None)], "doc_id long, text string"), RANKS).collect() == []


def test_very_long_white_space():
    encoder = vocabularies.rank_encoder(vocabularies.read_file(RANKS))
    for text in (" " * 300_000, "a" + " " * 200_000 + "b", "a \n" + "\n" * 150_000 + "c  d", " " * 65_538 + "é", "x " * 70_000):
        parts = vocabularies.chunks(text, 1 << 18)
        assert "".join(parts) == text
        assert [i for part in parts for i in encoder.encode_ordinary(part)] == encoder.encode_ordinary(text)
    mixed = " \n\t" * 100_000
    assert "".join(vocabularies.chunks(mixed, 1 << 18)) == mixed and max(map(len, vocabularies.chunks(mixed, 1 << 18))) <= 1 << 17


def test_a_million_spaces_are_packed(spark):
    text = "start" + " " * 1_000_000 + "end"
    encoder = vocabularies.rank_encoder(vocabularies.read_file(RANKS))
    rows = packing.pack_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), RANKS).collect()
    ids = np.concatenate([np.frombuffer(r.token_ids, "<u2") for r in rows])
    pieces = []
    for r in rows:
        own = np.frombuffer(r.token_ids, "<u2")
        pieces += [(s, own[a:b]) for a, b, s in zip(r.cu_seqlens, r.cu_seqlens[1:], r.segment_starts, strict=False) if s is not None]
    found = np.concatenate([own for _, own in sorted(pieces, key=lambda piece: piece[0])])
    assert len(ids) >= len(found) and encoder.decode(found[:-1].tolist()) == text


def test_only_short_parts_are_remembered():
    counter = token_counts.Counter(vocabularies.read_file(JSON), ".json")
    assert counter.count(["日本語" * 500 + " word", "日本語" * 500]) == [whole("日本語" * 500 + " word"), whole("日本語" * 500)]
    assert set(counter.known) == {" word"}
