"""Periodic runs: stretches of a text in which the same words come round again and again.

Every run has a Lyndon root, a word sequence smaller than all its proper suffixes,
under one of two opposite orders of the vocabulary.  Baier's grouping, the first
phase of his suffix sorter, gives the longest Lyndon sequence at every position
directly.  Each is extended to both sides as far as words one period apart are
equal, and what is long enough is a run.

Most text never repeats six words within a document, which a run of twelve words
or more always does, so only stretches covered by such repeats are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.substring_dedup import window_hashes

#: Runs of fewer words are not reported.
MIN_LENGTH = 12
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def lyndon_lengths(ranks: list[int], starts: list[int]) -> list[int]:
    """Length of the longest Lyndon word at every position, by Baier's grouping.

    ``ranks`` are the symbols' places in their order, from 0 without gaps; ``starts``
    are the positions where independent sequences begin.  Groups are taken from the
    highest down.  Each member extends the nearest earlier position that no higher
    group holds, and positions that grow alike form a new group right above their old one.
    """
    groups = max(ranks, default=-1) + 1
    group = list(ranks)
    members: list[list[int]] = [[] for _ in range(groups)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    size = [1] * groups
    below = list(range(-1, groups - 1))
    above = list(range(1, groups + 1))
    below.append(groups - 1)  # the end of the list of groups
    members.append([])
    size.append(0)
    above.append(-1)
    left = list(range(-1, len(ranks) - 1))
    for start in starts:
        left[start] = -1
    lyndon = [0] * len(ranks)

    current = below[groups]
    while current >= 0:
        here = [i for i in members[current] if group[i] == current]
        grown = size[current]
        for i in here:
            lyndon[i] = grown
        hits: dict[int, int] = {}
        for i in here:
            at = left[i]
            while at >= 0 and lyndon[at]:
                at = left[at]
            left[i] = at
            if at >= 0:
                hits[at] = hits.get(at, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for at, times in hits.items():
            moved.setdefault((times, group[at]), []).append(at)
        for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new, after = len(members), above[old]
            for at in moved[times, old]:
                group[at] = new
            members.append(moved[times, old])
            size.append(size[old] + times * grown)
            below.append(old)
            above.append(after)
            above[old] = below[after] = new
        current = below[current]
    return lyndon


def _names(symbols: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``, an integer that stands for exactly the symbols from each position on."""
    levels = [symbols.astype(np.int64)]
    while (step := 1 << len(levels)) <= longest:
        last = levels[-1]
        pairs = last[:len(last) - step // 2].astype(np.int64) * (int(last.max()) + 1) + last[step // 2:]
        levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
    return levels


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
    """How many symbols from ``a`` and ``b`` on (or up to them, going back) are equal, ``room`` at most."""
    done = np.zeros(len(a), np.int64)
    for power in range(len(levels) - 1, -1, -1):
        step, names = 1 << power, levels[power]
        rest = np.flatnonzero(done + step <= room)
        shift = -done[rest] - step + 1 if back else done[rest]
        same = names[a[rest] + shift] == names[b[rest] + shift]
        done[rest[same]] += step
    return done


def runs_of(symbols: np.ndarray, starts: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in independent sequences laid end to end."""
    if not len(symbols):
        return np.empty((0, 3), np.int64)
    sizes = np.diff(starts, append=len(symbols))
    first = np.repeat(starts, sizes)
    end = first + np.repeat(sizes, sizes)
    at = np.arange(len(symbols))
    levels = _names(symbols, int(sizes.max()))
    found = []
    for ranks in (symbols, symbols.max() - symbols):
        period = np.array(lyndon_lengths(ranks.tolist(), starts.tolist()))
        ahead = _common(levels, at, np.minimum(at + period, len(symbols) - 1), end - at - period, back=False)
        behind = _common(levels, at - 1, at + period - 1, at - first, back=True)
        length = behind + period + ahead
        run = length >= np.maximum(min_length, 2 * period)
        found.append(np.column_stack([at - behind, length, period])[run])
    return np.unique(np.concatenate(found), axis=0)


def _covered(flags: np.ndarray, width: int, size: int) -> np.ndarray:
    """The positions within ``width`` from a flagged one on."""
    change = np.zeros(size + 1, np.int64)
    change[:len(flags)] += flags
    change[width:width + len(flags)] -= flags
    return np.cumsum(change[:size]) > 0


def runs_of_texts(words: list[list[bytes]], min_length: int = MIN_LENGTH) -> list[np.ndarray]:
    """For each text, given as its words, the rows ``start, length, period`` of its runs by start, then period."""
    sizes = np.array([len(w) for w in words], np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    offset = np.cumsum(sizes) - sizes
    flat = [word for text in words for word in text]
    width = min_length // 2
    hashes = np.fromiter(map(hash, flat), np.int64, len(flat)).view("<u8")
    grams = window_hashes(hashes, width) ^ (owner[:max(0, len(flat) - width + 1)].astype("<u8") << np.uint64(40))
    order = np.argsort(grams)
    same = np.diff(grams[order]) == 0
    repeated = np.zeros(len(grams), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True

    kept = np.flatnonzero(_covered(repeated, width, len(flat)))
    new = (np.diff(kept, prepend=-2) > 1) | (np.diff(owner[kept], prepend=-1) > 0)
    starts = np.flatnonzero(new)
    long = np.repeat(np.diff(starts, append=len(kept)) >= min_length, np.diff(starts, append=len(kept)))
    kept, new = kept[long], new[long]
    symbols = pd.factorize(np.array([*(flat[i] for i in kept.tolist()), None], object)[:-1])[0]
    runs = runs_of(symbols, np.flatnonzero(new), min_length)
    where = kept[runs[:, 0]]
    runs[:, 0] = where - offset[owner[where]]
    return np.split(runs, np.searchsorted(owner[where], np.arange(1, len(words)))) if words else []


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats: of every run its first period stays."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [word for word, inside in zip(words, np.cumsum(change).tolist()) if not inside]


def _portions(texts: pd.Series, max_bytes: int) -> Iterator[list[str]]:
    """The texts in their order, in lists of about ``max_bytes`` or one text."""
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text)
        if size >= max_bytes:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def periodic_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = MIN_LENGTH,
    portion_bytes: int = 4 << 20,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, runs, collapsed_text``.

    A run is a stretch of at least ``min_length`` (12 or more) words and at least two
    of its smallest periods that no neighbouring word extends.  ``runs`` lists start (a
    word number from 0), length and period, by start, then period.  ``collapsed_text``
    is the text without the repetitions, words joined by one blank.

    Words are separated by blanks and ASCII control spaces.  Null and empty texts have
    no words and no runs.  Rows are judged one by one, so repeated rows and null ids stay as
    they are; an empty table gives an empty result and other columns are ignored.
    Texts are searched in portions of about ``portion_bytes``; a longer text is a portion of its own.
    """
    if min_length < MIN_LENGTH:
        raise ValueError(f"min_length must be {MIN_LENGTH} or more")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for texts in _portions(batch["text"], portion_bytes):
                words = [text.encode().split() for text in texts]
                found = runs_of_texts(words, min_length)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[done:done + len(texts)].array,
                    "n_words": [len(w) for w in words],
                    "runs": [[dict(zip(("start", "length", "period"), run)) for run in runs.tolist()] for runs in found],
                    "collapsed_text": [b" ".join(collapse(w, runs)).decode() for w, runs in zip(words, found)],
                })
                done += len(texts)

    rows = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(search, f"doc_id string, n_words long, runs {RUNS}, collapsed_text string").withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))
