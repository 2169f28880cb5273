from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from tallyflow.llm.components import connected_components
from tallyflow.llm.exact_dedup import exact_duplicates
from tallyflow.llm.simhash_dedup import fingerprint_of, linked_fingerprints, near_duplicates
from tallyflow.llm.substring_dedup import remove_repeated_passages


@pytest.mark.parametrize("block_chars,key_bits", [(4096, 48), (700, 3)])
def test_exact_copies_share_one_keeper_even_if_hash_prefixes_collide(make_docs, texts, block_chars, key_bits):
    same = defaultdict(list)
    for doc_id, text in texts.items():
        same[text or ""].append(doc_id)
    got = exact_duplicates(make_docs(texts), block_chars=block_chars, key_bits=key_bits).collect()
    assert len(got) == len(texts)
    for row in got:
        group = same[texts[row.doc_id] or ""]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
        assert row.text_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_repeated_rows_are_one_document_and_null_ids_lose(make_docs):
    docs = make_docs([(1, "same"), (1, "same"), (None, "same"), (2, "other")])
    got = {row.doc_id: (row.keep_id, row.group_size, row.kept) for row in exact_duplicates(docs).collect()}
    assert got == {1: (1, 2, True), None: (1, 2, False), 2: (2, 1, True)}


def test_near_copies_match_a_search_of_all_pairs(make_docs, texts):
    marks = {doc_id: fingerprint_of(text) for doc_id, text in texts.items()}
    lowest = {doc_id: doc_id for doc_id in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if ((marks[a] ^ marks[b]) & (2**64 - 1)).bit_count() <= 3:
                    lowest[a] = min(lowest[a], lowest[b])
    got = {row.doc_id: (row.fingerprint, row.component_id) for row in near_duplicates(make_docs(texts)).collect()}
    assert got == {doc_id: (marks[doc_id], lowest[doc_id]) for doc_id in texts}
    assert lowest[5] == lowest[6] == 4 and lowest[2] == 1


def test_links_are_found_wherever_the_bits_differ(spark):
    base = 0x0123456789ABCDEF
    flips = [(0, 1, 2), (0, 16, 32), (15, 47, 63), (20, 21, 60), (40, 41), (63,)]
    marks = {base} | {base ^ sum(1 << bit for bit in bits) for bits in flips}
    marks = {mark - (1 << 64) if mark >> 63 else mark for mark in marks}
    near = {(a, b) for a in marks for b in marks if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    got = linked_fingerprints(spark.createDataFrame([(mark,) for mark in marks], "fingerprint long"))
    assert {tuple(row) for row in got.collect()} == near


def test_components_of_paths_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 140), 100), 200: 200, 201: 200, 202: 200}


@pytest.mark.parametrize("part_bytes", [16 << 20, 500])
def test_passages_of_earlier_documents_are_removed(make_docs, texts, part_bytes):
    words = {doc_id: (text or "").encode().split() for doc_id, text in texts.items()}
    first: dict = {}
    for doc_id in sorted(words):
        for i in range(len(words[doc_id]) - 12):
            first.setdefault(tuple(words[doc_id][i:i + 13]), doc_id)
    got = remove_repeated_passages(make_docs(texts), part_bytes=part_bytes).collect()
    assert len(got) == len(texts)
    for row in got:
        own = words[row.doc_id]
        covered = {j for i in range(len(own) - 12) if first[tuple(own[i:i + 13])] < row.doc_id for j in range(i, i + 13)}
        kept = b" ".join(word for i, word in enumerate(own) if i not in covered).decode()
        assert (row.n_words, row.n_removed, row.kept_text) == (len(own), len(covered), kept)
    assert {row.doc_id: row.kept_text for row in got}[9] == "kept first kept last"


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, remove_repeated_passages])
def test_empty_tables_give_empty_results(make_docs, operator):
    assert operator(make_docs([])).collect() == []
