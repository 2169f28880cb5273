"""Removing passages that an earlier document already has.

Blocks of few words anchor the search.  Every document is an index of its blocks that
do not overlap and probes the others' with its rolling runs of the same length.  A
block is just long enough that each passage of ``window`` words holds a whole one, so
only passages around a hit can repeat.  Those are extended to ``window`` words, and
equal ones meet again: all but those of the smallest document id are repeats.
Overlapping repeats join up to maximal repeated passages, and the words they cover are
removed.

Each hit is extended to passages, not against the documents that hold its block, so a
frequent block costs no more than its own occurrences.

Rows of one block or passage each would be several times the size of the corpus.  They
travel in packs: one row holds those of a slice of the corpus that fall into one range
of hashes.  A slice sends each different one once, for its first document, so a passage
that very many documents share stays small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Another multiplier, which decides where equal passages meet.
_PLACE_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def word_hashes(text: str) -> np.ndarray:
    words = text.encode().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), "<u8", len(words))


def window_hashes(words: np.ndarray, length: int, step: np.uint64 = _STEP) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, given the words' hashes."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, "<u8")
    for i in range(length if count else 0):
        total *= step
        total += words[i:i + count]
    total ^= total >> np.uint64(32)
    total *= step
    return total ^ (total >> np.uint64(29))


def _entry(hash_type: str) -> np.dtype:
    return np.dtype([("hash", hash_type), ("doc", "<i8")])


def pack_entries(hashes: np.ndarray, docs: np.ndarray) -> bytes:
    """Entries as bytes, documents as differences, ordered by significance so that Spark's compression finds the zeros."""
    entries = np.empty(len(hashes), _entry(hashes.dtype))
    entries["hash"], entries["doc"] = hashes, np.diff(docs, prepend=0)
    return np.ascontiguousarray(entries.view(np.uint8).reshape(-1, entries.itemsize).T).tobytes()


def unpack_entries(packs: Iterable[bytes], hash_type: str) -> tuple[np.ndarray, np.ndarray]:
    entry = _entry(hash_type)
    parts = [
        np.ascontiguousarray(np.frombuffer(pack, np.uint8).reshape(entry.itemsize, -1).T).view(entry)[:, 0]
        for pack in packs if pack
    ]
    return (np.concatenate([np.empty(0, hash_type), *(p["hash"] for p in parts)]),
            np.concatenate([np.empty(0, "<i8"), *(np.cumsum(p["doc"]) for p in parts)]))


def _dealt(parts: np.ndarray, hashes: np.ndarray, docs: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The entries of each part, in their order."""
    order = np.argsort(parts, kind="stable")
    found, starts = np.unique(parts[order], return_index=True)
    for part, chosen in zip(found, np.split(order, starts[1:])):
        yield int(part), pack_entries(hashes[chosen], docs[chosen])


def _hash_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Equal ranges of the upper half of the hashes."""
    return (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _groups(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order in which equal hashes stand together, where each group starts in it, and each place's group."""
    order = np.argsort(hashes, kind="stable")
    new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _by_doc(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(docs, kind="stable")
    return hashes[order], docs[order]


def _doc_part(docs: np.ndarray, parts: int) -> np.ndarray:
    """Spreads neighbouring ids over all parts."""
    return ((docs.astype("<u8") * _STEP) >> np.uint64(33)) % np.uint64(parts)


def _slices(batches: Iterator[pd.DataFrame], chars: int = 4 << 20) -> Iterator[pd.DataFrame]:
    """The batches cut into slices of about so many characters, as rows alone do not bound a task's memory."""
    for batch in batches:
        for _, texts in batch.groupby(batch["text"].str.len().cumsum() // chars):
            yield texts


def _of_docs(doc_ids: pd.Series, packs: Iterable[bytes], hash_type: str) -> Iterator[np.ndarray]:
    """The hashes that the packs hold for each document."""
    hashes, owners = _by_doc(*unpack_entries(packs, hash_type))
    ids = doc_ids.to_numpy("<i8")
    for start, end in zip(np.searchsorted(owners, ids), np.searchsorted(owners, ids, "right")):
        yield hashes[start:end]


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 13,
    part_bytes: int = 16 << 20,
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_text``.

    A word is removed if a window covering it also starts in a document with a
    smaller id.  Windows are judged on the texts as given.  Words are separated by
    blanks and ASCII control spaces; kept words are joined by one blank.  Null and
    empty texts have no words, and texts shorter than a window lose none.  Rows of
    one id never count as repeats of each other.  A null id is treated as the
    smallest id.

    Tasks work on about ``part_bytes`` of text at a time; the number of parts grows
    with the corpus.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 62))).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = max(64, -(-size // part_bytes))
    block = (window + 1) // 2

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A slice's different blocks and probes, dealt by hash, and as hits those that several documents share."""
        for batch in _slices(batches):
            batch = batch.sort_values("doc_id")
            runs = [window_hashes(words, block) if len(words) >= window else words[:0] for words in map(word_hashes, batch["text"])]
            hashes = np.concatenate([np.empty(0, "<u8"), *runs])
            owners = np.repeat(batch["doc_id"].to_numpy("<i8"), [len(run) for run in runs])
            aligned = np.concatenate([np.empty(0, bool), *(np.arange(len(run)) % block == 0 for run in runs)])
            order, starts, group = _groups(hashes)
            firsts, lasts = order[starts], order[np.append(starts[1:], len(order))[:len(starts)] - 1]
            shared, indexed, probing = np.zeros((3, len(hashes)), bool)
            shared[order] = (owners[firsts] != owners[lasts])[group]
            indexed[firsts] = np.logical_or.reduceat(aligned[order], starts) if len(starts) else False
            probing[firsts] = ~indexed[firsts]
            # The upper half of a hash decides where it goes, the lower half is compared there.
            rows = [
                (part, chosen is shared, chosen is indexed, pack)
                for chosen, place, by in ((indexed, _hash_part, hashes), (probing, _hash_part, hashes), (shared, _doc_part, owners))
                for part, pack in _dealt(place(by[chosen], parts), hashes[chosen].astype("<u4"), owners[chosen])
            ]
            yield pd.DataFrame(rows, columns=["part", "found", "indexed", "pack"])

    def hits(key: tuple, packs: pd.DataFrame) -> pd.DataFrame:
        """Blocks that another slice probes and the probes that meet them, dealt by document."""
        if key[1]:
            return pd.DataFrame({"part": key[0], "pack": packs["pack"]})
        packs = packs.sort_values("indexed")
        hashes, owners = unpack_entries(packs["pack"], "<u4")
        probes = len(unpack_entries(packs["pack"][~packs["indexed"]], "<u4")[0])
        order, starts, group = _groups(hashes)
        met = (np.diff(starts, append=len(order)) > 1) & np.logical_or.reduceat(order >= probes, starts)
        chosen = order[met[group]]
        hashes, owners = _by_doc(hashes[chosen], owners[chosen])
        return pd.DataFrame(_dealt(_doc_part(owners, parts), hashes, owners), columns=["part", "pack"])

    def passages(key: tuple, texts: pd.DataFrame, packs: pd.DataFrame) -> pd.DataFrame:
        """The passages around all hits, different ones dealt by hash and repeated ones by document."""
        texts = texts.sort_values("doc_id")
        extended, places, sizes = [np.empty(0, "<u8")], [np.empty(0, "<u8")], []
        for text, found in zip(texts["text"], _of_docs(texts["doc_id"], packs["pack"], "<u4")):
            near = np.empty(0, np.int64)
            if len(found):
                words = word_hashes(text)
                before = np.cumsum(np.isin(window_hashes(words, block).astype("<u4"), found))
                before = np.concatenate([[0], before])
                near = np.flatnonzero(before[window - block + 1:] > before[:len(before) - (window - block + 1)])
                extended.append(window_hashes(words, window)[near])
                places.append(window_hashes(words, window, _PLACE_STEP)[near])
            sizes.append(len(near))
        hashes, owners = np.concatenate(extended), np.repeat(texts["doc_id"].to_numpy("<i8"), sizes)
        order, starts, group = _groups(hashes)
        first, again = np.zeros((2, len(hashes)), bool)
        first[order[starts]] = True
        again[order] = owners[order] > owners[order[starts]][group]
        rows = [
            (part, chosen is again, pack)
            for chosen, place in ((first, _hash_part(np.concatenate(places), parts)), (again, _doc_part(owners, parts)))
            for part, pack in _dealt(place[chosen], hashes[chosen], owners[chosen])
        ]
        return pd.DataFrame(rows, columns=["part", "found", "pack"])

    def repeats(key: tuple, packs: pd.DataFrame) -> pd.DataFrame:
        """Passages that a smaller document id has too, dealt by document."""
        if key[1]:
            return pd.DataFrame({"part": key[0], "pack": packs["pack"]})
        hashes, owners = _by_doc(*unpack_entries(packs["pack"], "<u8"))
        order, starts, group = _groups(hashes)
        again = np.zeros(len(hashes), bool)
        again[order] = owners[order] > owners[order[starts]][group]
        return pd.DataFrame(_dealt(_doc_part(owners[again], parts), hashes[again], owners[again]), columns=["part", "pack"])

    def cut(key: tuple, texts: pd.DataFrame, packs: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for doc_id, text, found in zip(texts["doc_id"], texts["text"], _of_docs(texts["doc_id"], packs["pack"], "<u8")):
            words = text.encode().split()
            kept = words
            if len(found):
                repeated = np.isin(window_hashes(word_hashes(text), window), found)
                change = np.zeros(len(words) + 1, np.int64)
                change[:len(repeated)] += repeated
                change[window:window + len(repeated)] -= repeated
                kept = [word for word, covered in zip(words, np.cumsum(change).tolist()) if not covered]
            rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_text"])

    @F.pandas_udf("long")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(_doc_part(ids.to_numpy("<i8"), parts).astype("int64"))

    placed = texts.withColumn("part", part_of("doc_id")).groupBy("part")
    anchored = (
        texts.mapInPandas(anchors, "part long, found boolean, indexed boolean, pack binary")
        .groupBy("part", "found").applyInPandas(hits, "part long, pack binary")
    )
    repeated = (
        placed.cogroup(anchored.groupBy("part")).applyInPandas(passages, "part long, found boolean, pack binary")
        .groupBy("part", "found").applyInPandas(repeats, "part long, pack binary")
    )
    cleaned = placed.cogroup(repeated.groupBy("part")).applyInPandas(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")
    return cleaned.withColumn("doc_id", F.when(F.col("doc_id") != -(1 << 62), F.col("doc_id")))
