from __future__ import annotations

import random

from tallyflow.llm.periodic_runs import collapse, lyndon_lengths, periodic_runs, runs_of_texts


def brute_force_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            part = words[start:start + length]
            smaller = any(part[q:] == part[:length - q] for q in range(1, period))
            if length >= max(min_length, 2 * period) and not smaller:
                found.append((start, length, period))
            i = max(i, start + 1)
    return sorted(found)


def brute_force_lyndon(ranks: list[int]) -> list[int]:
    def is_lyndon(word: list[int]) -> bool:
        return all(word < word[k:] for k in range(1, len(word)))

    return [max(end - i for end in range(i + 1, len(ranks) + 1) if is_lyndon(ranks[i:end])) for i in range(len(ranks))]


def test_grouping_gives_the_longest_lyndon_word_at_every_position():
    rng = random.Random(1)
    for _ in range(800):
        symbols = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(1, 13))]
        ranks = [sorted(set(symbols)).index(s) for s in symbols]
        assert lyndon_lengths(ranks, [0]) == brute_force_lyndon(ranks)


def test_runs_equal_a_brute_force_search():
    rng = random.Random(2)
    for _ in range(800):
        texts = []
        for _ in range(rng.randint(1, 5)):
            words = [b"w%d" % rng.randrange(rng.randint(1, 6)) for _ in range(rng.randint(0, 60))]
            if words and rng.random() < 0.6:
                start = rng.randrange(len(words))
                period = rng.randint(1, len(words) - start)
                words = words[:start] + [words[start + i % period] for i in range(len(words) - start)]
            texts.append(words)
        assert [[tuple(run) for run in runs.tolist()] for runs in runs_of_texts(texts)] == list(map(brute_force_runs, texts))


def test_long_text_with_many_different_words():
    words = [b"%d" % i for i in range(120_000)]
    words[70_000:] = words[20_000:70_000]
    assert runs_of_texts([words])[0].tolist() == [[20_000, 100_000, 50_000]]
    assert collapse(words, runs_of_texts([words])[0]) == words[:70_000]


def test_documents(make_docs):
    texts = {1: None, 2: "", 3: " \t\n", 4: "x " * 12, 5: "x " * 11, 6: "start " + "a b c " * 5 + "a end", 7: "a\u00a0b " * 13}
    docs = make_docs([*texts.items(), (6, texts[6]), (None, texts[4])])
    rows = periodic_runs(docs, portion_bytes=20).collect()
    assert len(rows) == 9
    found = {(row.doc_id, row.n_words): ([tuple(run) for run in row.runs], row.collapsed_text) for row in rows}
    assert found == {
        (1, 0): ([], ""), (2, 0): ([], ""), (3, 0): ([], ""),
        (4, 12): ([(0, 12, 1)], "x"), (None, 12): ([(0, 12, 1)], "x"),
        (5, 11): ([], " ".join("x" * 11)),
        (6, 18): ([(1, 16, 3)], "start a b c end"),
        (7, 13): ([(0, 13, 1)], "a\u00a0b"),
    }
    assert periodic_runs(docs.limit(0)).count() == 0
