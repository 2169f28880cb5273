"""Language identification, word first, with backoff to character n-grams.

Known words are scored by their log frequency in each language.  An unseen word
falls back to its longest known character n-grams, five characters at first and
single letters at last.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.tables import broadcast_if_small, stored

#: Letters, and the few numbers without digits such as fractions and Roman numerals.
_WORD = re.compile(r"[^\W\d_]+")
LONGEST = 5
UNDETERMINED = "und"
#: How many terms each language takes over from all languages together.
BORROWED = 100


def word_counts(text: str | None) -> Counter:
    """How often each word, a run of letters, occurs in lower case."""
    words = Counter(_WORD.findall((text or "").lower()))
    for mixed in [word for word in words if not word.isalpha()]:
        for word in "".join(c if c.isalpha() else " " for c in mixed).split():
            words[word] += words[mixed]
        del words[mixed]
    return words


@dataclass
class LanguageModel:
    """Log frequencies by language of words and of n-grams (keys start with a tab)."""

    languages: list[str]
    rows: dict[str, int]
    scores: np.ndarray
    seen: dict[str, np.ndarray] = field(default_factory=dict)

    def unseen_word(self, word: str) -> np.ndarray:
        """Mean score of the longest n-grams of which the model knows any; no preference if it knows none."""
        if (score := self.seen.get(word)) is not None:
            return score
        marked = f"<{word}>"
        score = np.zeros(len(self.languages))
        for n in range(min(LONGEST, len(marked)), 0, -1):
            grams = [self.rows.get("\t" + marked[i:i + n]) for i in range(len(marked) - n + 1)]
            if grams := [row for row in grams if row is not None]:
                score = self.scores[grams].mean(axis=0)
                break
        if len(self.seen) > 200_000:
            self.seen.clear()
        self.seen[word] = score
        return score

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters or without languages."""
        words = word_counts(text)
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        get = self.rows.get
        rows, times, total = [], [], np.zeros(len(self.languages))
        for word, count in words.items():
            row = get(word)
            if row is None:
                total += count * self.unseen_word(word)
            else:
                rows.append(row)
                times.append(count)
        if rows:
            total += np.array(times) @ self.scores[rows]
        share = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(share[best] / share.sum())


def fit_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_docs: int = 8_000, min_count: int = 3,
    max_terms: int = 600_000,
) -> LanguageModel:
    """Learn from about ``max_docs`` different texts of each language, chosen by their hash.

    Languages with fewer texts are learned from all of them, and copies of a text
    count once.  Words and n-grams seen fewer than ``min_count`` times are left to the
    backoff, and so are the rarest beyond about ``max_terms``, which bounds the model's size: it
    has one number for each term and language.  Rows without text or language are not used.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = stored(
        labelled.select("lang", F.xxhash64("text").alias("hash")).distinct().groupBy("lang").agg(
            F.count("*").alias("texts")),
        "language-sizes",
    )
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(broadcast_if_small(sizes), "lang").filter(place * F.col("texts") < max_docs).select(
        "lang", "text").distinct()
    words = stored(
        sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("term"))
        .filter("term <> ''").groupBy("lang", "term").count(),
        "word-counts",
    )
    marked = F.concat(F.lit("<"), F.col("term"), F.lit(">"))
    grams = F.flatten(F.array(*(
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1))),
                    lambda i, n=n: F.concat(F.lit("\t"), F.substring(marked, i, F.lit(n))))
        for n in range(1, LONGEST + 1)
    )))
    by_gram = words.select("lang", "count", F.explode(grams).alias("term")).groupBy("lang", "term").agg(
        F.sum("count").alias("count"))
    languages = [row.lang for row in words.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0), "float32"))
    by_lang = F.array(*(F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("count"))), F.lit(0)) for lang in languages))
    terms = stored(
        words.unionByName(by_gram).groupBy("term").agg(F.sum("count").alias("n"), by_lang.alias("by_lang"))
        .filter(F.col("n") >= min_count), "terms")
    fewest, kept = min_count, 0
    for row in terms.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().orderBy(F.desc("n")).collect():
        kept += row["count"]
        if kept > max_terms:
            fewest = row["n"] + 1
            break
    # As columns, a term costs the driver little more than its letters and numbers.
    chosen = terms.filter(F.col("n") >= fewest).select("term", "by_lang").toArrow()
    rows = {term: i for i, term in enumerate(chosen["term"].to_pylist())}
    table = chosen["by_lang"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(rows), len(languages))
    is_gram = np.array([term[0] == "\t" for term in rows], dtype=bool)
    for part in (is_gram, ~is_gram):
        table[part] = _log_shares(table[part])
    return LanguageModel(languages, rows, table.astype("float32"))


def _log_shares(counts: np.ndarray) -> np.ndarray:
    """Log frequency of every term (row) in every language (column).

    Each language is given ``BORROWED`` terms more, spread as in all languages
    together, so a language with few texts does not win by the terms it never showed.
    """
    overall = counts.sum(axis=1, keepdims=True) / counts.sum()
    return np.log((counts + BORROWED * overall) / (counts.sum(axis=0) + BORROWED))


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id, lang_pred, score``.

    Whole texts are scored; a null text or one without letters is ``und`` with
    score 0.  The model is sent to the workers once; its size is bounded by the
    sample it was fitted on.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    predicted = F.pandas_udf(predict, "lang_pred string, score double")
    return docs.select(F.col(id_col).alias("doc_id"), predicted(F.col(text_col)).alias("p")).select("doc_id", "p.*")
