"""Toxicity by a weighted finite-state grammar over clauses.

Five small transducers read a clause word by word.  Two mark insults and threats,
and three add what surrounds them: a target, a negation just before, reported
speech.  Composed, they are one transducer that writes each trigger as a pattern
such as "insult at a target, not negated", and the pattern's weight says how often
text that matches it is toxic beyond what chance explains.  A document's score is
that of its strongest match, raised by the others as far as they fill the text;
words that match no pattern add nothing.

Insults are learned from labelled documents, as words or word beginnings, and so
are the patterns' weights.  Function words are listed below.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.tables import broadcast_if_small, stored

#: Words for the person addressed or spoken about, in English, Spanish, French and German.
TARGETS = frozenset("you your he she they him her them tú usted ustedes tu vous ton votre du ihr euch dein".split())
#: Negations in the same languages.
NEGATIONS = frozenset("not no never isn't aren't nunca jamás ne pas jamais nicht kein keine nie".split())
#: Verbs that introduce what somebody else said.
REPORTS = frozenset("said says wrote quoted called dijo escribió dit écrit sagte schrieb".split())
#: Verbs that threaten when they have a target.
THREATS = frozenset("kill hurt destroy beat matar golpear tuer frapper töten schlagen".split())

CLAUSE = re.compile(r"[^.!?;\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
#: Lengths of the word beginnings that can be learned as insults.
STEMS = (4, 5, 6)
#: How many words a negation reaches.
NEGATION_REACH = 3
#: Weight assumed for a pattern before any document showed it, and how many documents that belief is worth.
#: Threatening verbs have many harmless uses, so only labels can make them count for much.
PRIOR = {"insult": 0.9, "threat": 0.1}
PRIOR_DOCS = 4
#: Score of a document without a match.
BASE = 0.02

#: What is known about a word: its classes, and the marks that transducers wrote on it.
Marks = frozenset[str]
NONE: Marks = frozenset()
#: The order of marks in a pattern's name; each pattern starts with one of the first two.
PATTERN = ("insult", "threat", "target", "negated", "reported")


@dataclass(frozen=True)
class Transducer:
    """Reads each word's marks and writes them with others added.

    ``read`` takes the state and a word's marks to the next state and the marks written.
    ``close`` gives the marks that all triggers of a clause gain at its end.
    """

    start: Hashable
    read: Callable[[Hashable, Marks], tuple[Hashable, Marks]]
    close: Callable[[Hashable], Marks] = lambda state: NONE

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one writes."""

        def read(states, marks):
            mine, marks = self.read(states[0], marks)
            others, marks = other.read(states[1], marks)
            return (mine, others), marks

        return Transducer((self.start, other.start), read, lambda states: self.close(states[0]) | other.close(states[1]))


def is_trigger(marks: Marks) -> bool:
    return "insult" in marks or "threat" in marks


def _marking(word_class: str, mark: str) -> Transducer:
    """Marks words of a class as triggers, unless they are triggers already."""
    return Transducer(None, lambda state, marks: (
        None, marks | {mark} if word_class in marks and not is_trigger(marks) else marks))


def _after(word_class: str, mark: str, reach: int | None = None) -> Transducer:
    """Marks triggers that follow a word of a class in the same clause, within ``reach`` words if given."""

    def read(left, marks):
        written = marks | {mark} if left and is_trigger(marks) else marks
        return (reach or 1) if word_class in marks else left if reach is None else max(0, left - 1), written

    return Transducer(0, read)


GRAMMAR = reduce(Transducer.then, [
    _marking("insulting", "insult"),
    _marking("threatening", "threat"),
    Transducer(False, lambda seen, marks: (seen or "person" in marks, marks),
               lambda seen: frozenset({"target"}) if seen else NONE),
    _after("negation", "negated", NEGATION_REACH),
    _after("report", "reported"),
])
#: The composed transducer's arcs, kept once followed: there are a few hundred.
_follow = lru_cache(maxsize=None)(GRAMMAR.read)
_LISTS = {"person": TARGETS, "negation": NEGATIONS, "report": REPORTS, "threatening": THREATS}
_CLASSES = {word: frozenset(name for name, words in _LISTS.items() if word in words)
            for word in frozenset().union(*_LISTS.values())}


@dataclass
class ToxicityModel:
    insults: dict[str, float] = field(default_factory=dict)
    patterns: dict[str, float] = field(default_factory=dict)

    def insult(self, word: str) -> float:
        """The word's weight, or that of its longest known beginning; 0 if harmless."""
        if weight := self.insults.get(word):
            return weight
        for n in reversed(STEMS):
            if len(word) >= n and (weight := self.insults.get(word[:n] + "*")):
                return weight
        return 0.0

    def matches(self, text: str | None) -> list[tuple[str, float]]:
        """``(pattern, weight of its trigger)`` for every trigger in the text."""
        text = (text or "").lower()
        triggers = {word: weight for word in set(WORD.findall(text))
                    if (weight := self.insult(word)) or word in THREATS}
        if not triggers:
            return []
        classes = _CLASSES | {word: _CLASSES.get(word, NONE) | {"insulting"} for word, weight in triggers.items() if weight}
        found = []
        for clause in CLAUSE.findall(text):
            words = WORD.findall(clause)
            if triggers.keys().isdisjoint(words):
                continue
            state, written = GRAMMAR.start, []
            for word in words:
                state, marks = _follow(state, classes.get(word, NONE))
                if word in triggers:
                    written.append((marks, triggers[word] or 1.0))
            closing = GRAMMAR.close(state)
            found += [(" ".join(mark for mark in PATTERN if mark in marks | closing), weight) for marks, weight in written]
        return found

    def score(self, text: str | None) -> float:
        """Toxicity from 0 to 1.

        The strongest match counts in full and the others by their mean over all
        clauses, so weak matches do not add up however long the text is.
        """
        weights = sorted(weight * self.patterns.get(pattern, prior(pattern)) for pattern, weight in self.matches(text))
        if not weights:
            return BASE
        strongest = weights.pop()
        clauses = max(len(weights) + 1, len(CLAUSE.findall(text)))
        others = math.exp(sum(math.log1p(-weight) for weight in weights) / clauses)
        return 1 - (1 - BASE) * (1 - strongest) * others


def prior(pattern: str) -> float:
    """Weight of a pattern that no labelled document shows.

    A target triples the odds; negated and reported clauses count far less.
    """
    kind, *marks = pattern.split()
    odds = PRIOR[kind] / (1 - PRIOR[kind]) * (3 if "target" in marks else 1)
    return odds / (1 + odds) * 0.3 ** (("negated" in marks) + ("reported" in marks))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_toxic: int = 4_000,
    max_clean: int = 16_000,
    min_support: int = 4,
    min_excess: float = 5.0,
) -> ToxicityModel:
    """Learn insults and pattern weights from about so many toxic and clean documents.

    ``labels`` has the ids of labelled documents and 1 for toxic ones.  Documents are
    chosen by the ids' hash, which bounds the lexicon.  Support counts different
    neighbours of a word, not documents, so the words of a text that was copied many
    times do not look toxic.  ``min_excess`` is how many standard deviations a word
    must occur more often in toxic text than chance explains.  A pattern's weight is
    the toxic share of its documents, but at most the share of its toxic documents
    that the rate in clean text does not explain, so a pattern that both use alike
    weighs nothing.  Without toxic rows the lexicon is empty.
    """
    labels = labels.select(F.col(id_col).alias("labelled"), (F.col(label_col) == 1).alias("toxic")).dropna()
    size = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), min(1.0, max_toxic / max(1, size.get(True, 0)))).otherwise(
        min(1.0, max_clean / max(1, size.get(False, 0))))
    chosen = labels.filter(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < share * 1_000_000)
    sample = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .join(broadcast_if_small(chosen), F.col("doc_id") == F.col("labelled"))
        .select("text", "toxic").dropna().distinct(),
        "labelled",
    )

    support = stored(term_support(sample).filter(F.col("toxic") + F.col("clean") >= min_support), "support")
    # A word's chance share is that of all words, not of documents: toxic ones may be longer.
    total = support.agg(F.sum("toxic"), F.sum("clean")).first()
    toxic_share = (total[0] or 0) / max(1, (total[0] or 0) + (total[1] or 0))
    chance = (F.col("toxic") + F.col("clean")) * toxic_share
    weight = (F.col("toxic") + 0.5) / (F.col("toxic") + F.col("clean") + 1)
    insults = support.filter(
        (F.col("toxic") >= min_support) & ((F.col("toxic") - chance) / F.sqrt(chance + 1) >= min_excess)
        & (weight >= 0.8)).select("term", weight.alias("weight")).collect()
    model = ToxicityModel({row["term"]: row["weight"] for row in insults})

    sampled = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic_per_clean = sampled.get(True, 0) / max(1, sampled.get(False, 0))
    for row in _pattern_counts(sample, model).collect():
        excess = max(0.0, row["toxic"] - (row["docs"] - row["toxic"]) * toxic_per_clean)
        belief = PRIOR_DOCS * prior(row["pattern"])
        model.patterns[row["pattern"]] = min((row["toxic"] + belief) / (row["docs"] + PRIOR_DOCS),
                                             (excess + belief) / (row["toxic"] + PRIOR_DOCS))
    return model


def term_support(sample: DataFrame) -> DataFrame:
    """``term, toxic, clean``: for every word and word beginning, how many different neighbours it has in either text."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}']+"), lambda w: w != "")
    seen = F.transform("words", lambda w, i: F.struct(
        w.alias("word"), F.xxhash64(F.get("words", i - 1), F.get("words", i + 1)).alias("beside")))
    terms = F.array(F.col("word"), *(
        F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS))
    # Words move once, before each becomes several terms: equal terms beside the same words are then in one task.
    return (
        sample.select("toxic", words.alias("words")).select("toxic", F.explode(seen).alias("s")).select("toxic", "s.*")
        .repartition("beside").select("toxic", "beside", F.explode(terms).alias("term")).filter("term IS NOT NULL").distinct()
        .groupBy("term").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
    )


def _pattern_counts(sample: DataFrame, model: ToxicityModel) -> DataFrame:
    """``pattern, docs, toxic``: a handful of rows, one for each pattern that occurs."""

    @F.pandas_udf("array<string>")
    def patterns(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({pattern for pattern, _ in model.matches(t)}))

    return sample.select("toxic", F.explode(patterns("text")).alias("pattern")).groupBy("pattern").agg(
        F.count("*").alias("docs"), F.count_if("toxic").alias("toxic"))


def toxicity_scorer(spark: SparkSession, model: ToxicityModel):
    """A function from a text column to its score from 0 to 1.

    Whole texts are scored.  Null and empty texts, and texts without a match, get
    the base score 0.02.
    """
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return F.pandas_udf(score, "double")
