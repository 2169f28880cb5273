"""Benchmark decontamination by spaced-seed hashing.

A spaced seed looks at some words of a short span and ignores the others, so a
copied passage is still found where single words were replaced.  The seeds of
every benchmark position are joined with those of every document position.  A
hit says where the item would lie in the document; there the words
are compared one by one, and only passages that agree closely enough count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.tables import stored

#: Word offsets that each seed looks at.  Wherever a fifth of the words of an item, or of a
#: window of 20, is replaced, one of these seeds still fits between the replaced words.
MASKS = ((0, 1, 2, 3), (0, 1, 2, 4))
#: Items with fewer words have too little room for these seeds and get seeds of their own length.
MIN_WORDS = 8


def short_masks(width: int, min_agreement: float) -> list[tuple[int, ...]]:
    """For items of ``width`` words: every choice of as many words as must agree."""
    return list(combinations(range(width), math.ceil(round(min_agreement * width, 9))))


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 20,
    min_agreement: float = 0.8,
) -> DataFrame:
    """``doc_id, item_id, overlap`` for every document that contains a benchmark passage.

    ``overlap`` is the best share of equal words over ``window`` consecutive
    words of the item (over the whole item if it is shorter) laid upon the
    document; pairs below ``min_agreement`` are left out.  Words are runs of
    letters and digits in lower case.  With ``window`` and ``min_agreement`` as
    given no pair is missed; a lower agreement can leave no seed unbroken.  Null and
    empty texts contain nothing and are contained in nothing.  Repeated rows count once;
    an empty table on either side gives an empty result.  Rows with a null id are
    found like any other.

    Items and their seeds are written first, so the planner knows their size and sends
    them to every task only below the session's broadcast threshold.
    """
    items = stored(
        benchmark.select(F.col(item_id_col).alias("item_id"), _words(item_text_col).alias("item"))
        .filter(F.size("item") > 0).distinct(),
        "benchmark",
    )
    size = F.size("item")
    short = [row.n for row in items.filter(size < MIN_WORDS).select(size.alias("n")).distinct().orderBy("n").collect()]
    own = [(width, short_masks(width, min_agreement)) for width in short]
    seeds = F.when(size >= MIN_WORDS, _seeds("item", _numbered(MASKS)))
    for width, masks in own:
        seeds = seeds.when(size == width, F.array(*(_seed("item", F.lit(0), *mask) for mask in _numbered(masks, width))))
    wanted = stored(items.select("item_id", size.alias("n"), F.explode(seeds).alias("s")).select(
        F.struct("item_id", "n").alias("of"), F.col("s.at").alias("item_at"), F.col("s.seed").alias("seed")), "seeds")
    every = [*_numbered(MASKS), *(mask for width, masks in own for mask in _numbered(masks, width))]
    probes = (
        docs.select(F.col(id_col).alias("doc_id"), _words(text_col).alias("words"))
        .select("doc_id", F.explode(_seeds("words", every)).alias("s"))
        .select("doc_id", F.col("s.at").alias("at"), F.col("s.seed").alias("seed"))
    )
    hits = stored(
        probes.join(wanted, "seed")
        .select("doc_id", F.struct("of", (F.col("at") - F.col("item_at")).alias("shift")).alias("hit"))
        .groupBy("doc_id").agg(F.collect_set("hit").alias("hits")),
        "seed-hits",
    )

    def under(hit: Column) -> Column:
        """The words of the document on which the item would lie; nulls stand for those before its first."""
        before = F.greatest(-hit["shift"], F.lit(0))
        there = F.slice("words", F.greatest(hit["shift"], F.lit(0)) + 1, F.greatest(hit["of"]["n"] - before, F.lit(0)))
        nothing = F.array_repeat(F.lit(None).cast("string"), before)
        return F.struct(hit["of"]["item_id"].alias("item_id"), F.concat(nothing, there).alias("part"))

    laid = (
        docs.select(F.col(id_col).alias("doc_id"), _words(text_col).alias("words"))
        .join(hits.withColumnRenamed("doc_id", "hit_id"), F.col("doc_id").eqNullSafe(F.col("hit_id")))
        .select("doc_id", F.explode(F.transform("hits", under)).alias("hit"))
        .select("doc_id", F.col("hit.item_id").alias("of"), "hit.part")
        .join(items, F.col("of").eqNullSafe(F.col("item_id")))
    )
    equal = F.transform("item", lambda word, i: F.when(F.get("part", i) == word, 1).otherwise(0))
    return (
        laid.select("doc_id", "item_id", _best_window(equal, window).alias("overlap"))
        .filter(F.col("overlap") >= min_agreement)
        .groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row per document: ``doc_id, contaminated, n_items, overlap, item_ids``.

    Clean documents have no items and overlap 0.  See :func:`benchmark_overlaps`.
    """
    found = benchmark_overlaps(docs, benchmark, id_col=id_col, **options).groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("overlap").alias("overlap"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    found = stored(found.withColumnRenamed("doc_id", "found_id"), "overlaps")
    return docs.select(F.col(id_col).alias("doc_id")).join(
        found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def _words(text_col: str) -> Column:
    words = F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(words, lambda w: w != "")


def _numbered(masks: Iterable[tuple[int, ...]], width: int = 0) -> list[tuple[int, tuple[int, ...]]]:
    """Masks with numbers that no other mask has; ``width`` is that of short items."""
    return [(1000 * width + n, mask) for n, mask in enumerate(masks)]


def _seed(words: str, start: Column, number: int, mask: tuple[int, ...]) -> Column:
    seed = F.xxhash64(F.lit(number), *(F.get(F.col(words), start + offset) for offset in mask))
    return F.struct(start.alias("at"), seed.alias("seed"))


def _seeds(words: str, masks: list[tuple[int, tuple[int, ...]]]) -> Column:
    """Array of ``struct(at, seed)``: each mask's hash at every position where the shortest one fits.

    A longer mask that reaches past the end hashes the words that are there.
    """
    last = F.size(words) - min(mask[-1] + 1 for _, mask in masks)
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(starts, lambda start: F.array(*(_seed(words, start, *mask) for mask in masks))))


def _best_window(equal: Column, window: int) -> Column:
    width = F.least(F.size(equal), F.lit(window))
    share = F.transform(
        F.sequence(F.lit(1), F.size(equal) - width + 1),
        lambda start: F.aggregate(F.slice(equal, start, width), F.lit(0), lambda total, x: total + x) / width,
    )
    return F.array_max(share)
