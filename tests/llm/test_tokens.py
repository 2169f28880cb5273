from __future__ import annotations

import os
import zlib
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyflow.llm import range_coder
from tallyflow.llm.packing import pack_documents, plan_sequences
from tallyflow.llm.token_files import read_token_files, write_token_files
from tallyflow.llm.tokens import END_ID, Encoder, default_tokenizer

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def plain_ids(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab'stS1 .,!\n\t é́²<|>_-", max_size=40))
def test_pieces_have_the_ids_of_the_whole_text(text):
    assert Encoder(default_tokenizer(), remember=3).encode(text).tolist() == plain_ids(text)


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="aZÀÖ×Øö÷ʯʰªµ²½ßя'09 .,!&\n", max_size=30))
def test_words_have_the_ids_of_the_whole_text(text):
    assert Encoder(default_tokenizer()).encode(text).tolist() == plain_ids(text)


# Texts with odd marks and zero characters, made up for the test.
@pytest.mark.parametrize("text", [
    "one, two. Three!\nFour... five_, six.,\n seven.\n\nEight? ",
    "one \0, two\0.\nThree", "\0", "x², y½.\nZ", ",. a\n.b",
])
def test_marks_and_line_breaks_have_the_ids_of_the_whole_text(text):
    assert Encoder(default_tokenizer()).encode(text).tolist() == plain_ids(text)


def test_a_word_is_remembered_without_its_marks():
    encoder = Encoder(default_tokenizer())
    encoder.encode("a word, word. word!\nA word; end")
    assert [piece for piece in encoder.known if "word" in piece] == ["word"]


def test_plain_words_need_no_splitting_by_the_tokenizer():
    text = "Ein schöner Tag, 12 Uhr! Déjà vu..."
    encoder = Encoder(default_tokenizer())
    encoder.tokenizer = None
    assert encoder.encode(text).tolist() == plain_ids(text)


def test_a_frequent_word_outlasts_a_full_memory():
    encoder, coded = Encoder(default_tokenizer(), remember=4), []
    model = encoder.model
    encoder.model = SimpleNamespace(tokenize=lambda letters: coded.append(letters) or model.tokenize(letters))
    for word in "one two three four five six seven eight".split():
        encoder.encode(f"x often {word}")
    assert coded.count("Ġoften") == 1


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, range_coder.MAX_ID - 1) | st.integers(0, 3), max_size=300), st.integers(1, 40))
def test_range_coder_round_trip(ids, times):
    assert range_coder.decode(range_coder.encode(np.array(ids * times))).tolist() == ids * times


def test_coded_size_follows_the_frequency_of_ids():
    ids = np.random.default_rng(1).geometric(0.02, 200_000) * 997 % 50_000
    shares = np.unique(ids, return_counts=True)[1] / len(ids)
    assert len(range_coder.encode(ids)) * 8 < 1.05 * len(ids) * -(shares * np.log2(shares)).sum()


def test_successors_of_one_and_of_two_ids_are_predicted():
    rng = np.random.default_rng(1)
    first = rng.integers(0, 200, 40_000)
    after_one = np.stack([first, first + 1000], axis=1).reshape(-1)
    pairs = rng.integers(0, 30, (40_000, 2))
    after_two = np.column_stack([pairs, 1000 + (pairs[:, 0] * 7 + pairs[:, 1] * 11) % 30]).reshape(-1)
    assert len(range_coder.encode(after_one)) * 8 < 1.25 * len(first) * np.log2(200)
    assert len(range_coder.encode(after_two)) * 8 < 1.25 * len(pairs) * 2 * np.log2(30)


def test_damaged_predictions_are_noticed():
    data = bytearray(range_coder.encode(np.arange(10_000)))
    data[40] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode(bytes(data))


def test_damaged_segments_are_noticed():
    data = bytearray(range_coder.encode(np.arange(10_000)))
    data[-200] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode(bytes(data))


def test_token_files_read_back_in_id_order(spark, make_docs, texts, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(make_docs(texts), path, segment_ids=5000)
    start = 0
    for row in sorted(read_token_files(spark, path).collect()):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, ids) == (start, plain_ids(texts[row.doc_id]))
        start += len(ids)


def test_packed_pieces_cover_every_document_without_gaps(make_docs, texts):
    rows = pack_documents(make_docs(texts), capacity=64).collect()
    ids = {doc_id: np.array(plain_ids(text), "<u4") for doc_id, text in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append((row.piece, row.start, row.length))
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start:row.start + row.length].tobytes())
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id in texts:
        end = 0
        for n, (piece, start, length) in enumerate(sorted(pieces[doc_id])):
            assert (piece, start) == (n, end) and (length == 64 or n == 0)
            end += length
        assert end == len(ids[doc_id])
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 40), max_size=12))
def test_plan_is_best_fit_decreasing(counts):
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [room for room in rooms if room >= length]
            best = min(fitting, default=50)
            if fitting:
                rooms.remove(best)
            rooms.append(best - length)
    plan = plan_sequences(counts, 50)
    placed = defaultdict(int)
    for times, pattern in plan:
        for length, each in pattern.items():
            placed[length] += times * each
    assert placed == counts and sum(times for times, _ in plan) == len(rooms)


def test_an_empty_corpus_packs_and_writes_nothing(spark, make_docs, tmp_path):
    assert pack_documents(make_docs([])).collect() == []
    write_token_files(make_docs([]), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
