from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

from invented_prose import prose
from pyspark.sql import functions as F

from tallyflow.llm.decontamination import MASKS, MIN_WORDS, benchmark_overlaps, contaminated_documents
from tallyflow.llm.language_id import fit_languages, identify_languages
from tallyflow.llm.secret_scan import scan_secrets
from tallyflow.llm.sharding import assign_shards, write_shards
from tallyflow.llm.toxicity import ToxicityModel, fit_toxicity, term_support, toxicity_scorer


def test_shards_fit_and_their_prefixes_do_not_overlap(make_docs, texts):
    many = {**texts, **{100 + i: prose(i, 50) for i in range(300)}}
    rows = assign_shards(make_docs(many), max_bytes=20_000).collect()
    size = defaultdict(int)
    for row in rows:
        size[row.shard] += row.n_bytes
    assert len(rows) == len(many) and all(size[row.shard] == row.shard_bytes for row in rows)
    largest = {row.shard for row in rows if row.n_bytes > 20_000}
    assert largest and all(size[shard] <= 20_000 for shard in size.keys() - largest)
    assert not any(a != b and b.startswith(a) for a in size for b in size)
    assert assign_shards(make_docs([])).collect() == []


def test_written_shards_hold_every_row_once(spark, make_docs, tmp_path):
    rows = [(i, prose(i, 50)) for i in range(60)] + [(None, prose(i, 50)) for i in range(60, 70)]
    rows += [(1, prose(i, 50)) for i in range(70, 80)] + [(2, None), (2, None)]
    write_shards(make_docs(rows), str(tmp_path / "shards"), max_bytes=5_000)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(map(tuple, written.select("doc_id", "text").collect())) == Counter(rows)
    names = {row.shard for row in assign_shards(make_docs(rows), max_bytes=5_000).collect()}
    assert {row.shard for row in written.select("shard").collect()} == names
    write_shards(make_docs(rows).withColumn("shard", F.lit(1)), str(tmp_path / "one"))
    assert {row.shard for row in spark.read.parquet(str(tmp_path / "one")).select("shard").collect()} == {"s"}


def test_secrets_are_where_plain_patterns_find_them_and_weak_parts_need_company(make_docs):
    # All credentials here are made up for the test.
    secret = "Zq3" + "kT9w" * 10
    texts = {
        1: "é\U0001F600 password = 'hunter22' and secret:token:abcdefgh then token=abc", 2: None, 3: "",
        4: "AKIA" + "Q7" * 8 + " deadbeef" + "0123456789abcdef" * 2, 5: "user=maria wrote a letter", 6: f"{secret} alone",
        7: f"user=maria {secret} https://host.example/x", 8: f"user=maria {'far ' * 100} {secret}", 9: "API_KEY=" * 3 + "abcdef",
    }
    found = {row.doc_id: [(s.kind, s.start, s.end) for s in row.found] for row in scan_secrets(make_docs(texts)).collect()}
    assert found.keys() == texts.keys()
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
    for doc_id, text in texts.items():
        plain = [("assign", *m.span()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
        assert [span for span in found[doc_id] if span[0] == "assign"] == plain
    assert [kind for kind, *_ in found[4]] == ["access", "hex"]
    assert found[5] == found[6] == found[8] == []
    assert [kind for kind, *_ in found[7]] == ["ident", "key", "endpoint"]


def test_benchmark_passages_are_found_despite_replaced_words(spark, make_docs):
    item = prose(99, 30).split()
    changed = [*item[:9], "changed", *item[10:20], "again", *item[21:]]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "quite short"), (3, None)], "item_id long, text string")
    docs = make_docs({
        1: prose(5, 40) + " " + " ".join(item) + " " + prose(6, 40), 2: prose(5, 41) + " " + " ".join(changed),
        3: " ".join(reversed(item)), 4: None, 5: "too short", 6: prose(8, 300), 7: " ".join(item).upper(),
    })
    got = {row.doc_id: (row.contaminated, row.item_ids) for row in contaminated_documents(docs, bench).collect()}
    assert got == {**dict.fromkeys((1, 2, 7), (True, [1])), **dict.fromkeys((3, 4, 5, 6), (False, []))}
    assert contaminated_documents(make_docs([]), bench).collect() == []


def test_every_placement_of_replaced_words_leaves_a_seed():
    for width in range(MIN_WORDS, 21):
        for replaced in combinations(range(width), width // 5):
            assert any(seen.isdisjoint(replaced) for seen in (
                {start + offset for offset in mask} for mask in MASKS for start in range(width - mask[-1])))


def test_short_benchmark_items_are_found_at_every_word_offset(spark, make_docs):
    short, ten = prose(41, 8).split(), prose(42, 10).split()
    bench = spark.createDataFrame([(1, " ".join(short)), (2, " ".join(ten))], "item_id long, text string")
    texts = {offset: " ".join([prose(5, offset), *short, prose(6, 9)]) for offset in range(4)}
    pairs = list(combinations(range(10), 2))
    for n, pair in enumerate(pairs):
        texts[100 + n] = " ".join([prose(7, n % 2 + 1), *("changed" if i in pair else w for i, w in enumerate(ten))])
    got = {row.doc_id: row.item_ids for row in contaminated_documents(make_docs(texts), bench).collect()}
    assert got == {doc_id: [1] if doc_id < 100 else [2] for doc_id in texts}


def test_overlaps_equal_a_brute_force_search(spark, make_docs):
    vocabulary, rng = prose(1, 12).split(), random.Random(5)
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = {i: words(n) for i, n in enumerate((1, 2, 4, 5, 6, 7, 8, 9, 15, 25))}
    texts = {i: words(rng.randint(0, 12)) for i in range(30)}
    for n, item in enumerate(items.values()):
        changed = [rng.choice(vocabulary) if rng.random() < 0.15 else word for word in item]
        texts[100 + n] = words(3) + changed + words(2)
        texts[200 + n] = changed[:-1]
    expected = set()
    for (doc_id, text), (item_id, item) in product(texts.items(), items.items()):
        width = min(20, len(item))
        best = max((sum(0 <= at + i < len(text) and text[at + i] == item[i] for i in range(first, first + width)) / width
                    for at in range(-len(item), len(text)) for first in range(len(item) - width + 1)), default=0)
        if best >= 0.8:
            expected.add((doc_id, item_id, round(best, 6)))
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    rows = [(i, " ".join(text)) for i, text in texts.items()] + [(None, " ".join(items[9]))]
    got = {(row.doc_id, row.item_id, round(row.overlap, 6)) for row in benchmark_overlaps(make_docs(rows), bench).collect()}
    assert {row for row in got if row[0] is not None} == expected
    assert (None, 9, 1.0) in got


def test_languages_of_known_and_unseen_words(spark, make_docs):
    train = [("the cat and the dog are here", "en"), ("der hund und die katze sind hier", "de"), (None, "fr"), ("x", None)]
    model = fit_languages(spark.createDataFrame(train * 5, "text string, lang string"))
    docs = make_docs({1: "the dog", 2: "und katzen", 3: None, 4: "123 !", 5: "", 6: "½ ²³ Ⅷ ①"})
    got = {row.doc_id: row.lang_pred for row in identify_languages(docs, model).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "und"}
    untrained = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert identify_languages(docs, untrained).first().lang_pred == "und"


def test_clauses_weigh_insults_by_what_surrounds_them():
    model = ToxicityModel({"grobble": 0.95})  # an invented insult
    plain, aimed = model.score("What a grobble."), model.score("You are a grobble.")
    assert aimed > plain > 0.7
    assert max(model.score("You are not a grobble."), model.score("She said: he is a grobble")) < 0.7
    assert model.score("I will kill you") > model.score("kill the process")
    assert model.score(None) == model.score("") == model.score("harmless words") < 0.1


def test_rare_languages_are_learned_beside_large_ones_and_copies_count_once(spark, make_docs):
    large = [(f"the cat and the dog are here {prose(i, 5)}", "en") for i in range(400)]
    rare = [(f"le chat est dans la maison {prose(900 + i, 2)}", "fr") for i in range(4)]

    def fit(rows):
        return fit_languages(spark.createDataFrame(rows, "text string, lang string"), max_docs=20)

    model = fit(large + rare)
    assert model.predict("le chat est dans la maison")[0] == "fr"
    assert model.predict("the cat and the dog are here")[0] == model.predict(prose(5, 30))[0] == "en"
    copied = fit(large + large[:1] * 500 + large[1:40] * 5 + rare)
    assert {term: copied.scores[row].tolist() for term, row in copied.rows.items()} == {
        term: model.scores[row].tolist() for term, row in model.rows.items()}


def test_harmless_clauses_with_a_threatening_verb_do_not_reject_a_text():
    assert ToxicityModel().score("They beat him to the summit.") < 0.5
    weak = ToxicityModel(patterns={"threat target": 0.2})
    assert weak.score("They beat him to the summit. The view was fine. " * 50) < 0.5


def test_patterns_that_clean_text_uses_as_often_weigh_nothing(spark, make_docs):
    texts = {i: f"{prose(i, 9)}. They beat him to the summit." for i in range(200)}
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in texts], "doc_id long, toxic int")
    assert fit_toxicity(make_docs(texts), labels).patterns["threat target"] < 0.05


def test_insults_are_learned_from_labels(spark, make_docs):
    texts = {i: " ".join([prose(i, 20), "grobble" if i % 5 == 0 else "nice", prose(i + 999, 20)]) for i in range(200)}
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in texts if i < 150], "doc_id long, toxic int")
    model = fit_toxicity(make_docs(texts).withColumns({"toxic": F.lit("x"), "labelled": F.lit(1)}), labels)
    assert "grobble" in model.insults and "nice" not in model.insults
    docs = make_docs({**texts, 500: None})
    scores = dict(docs.select("doc_id", toxicity_scorer(spark, model)("text")).collect())
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(150, 200)) and scores[500] < 0.1
    assert fit_toxicity(make_docs([]), labels).insults == {}


def test_composed_transducers_write_what_surrounds_a_trigger():
    # The sentences and the insult are made up for the test.
    model = ToxicityModel({"blorb": 0.9})
    patterns = {
        "blorb": ["insult"], "a blorb like you": ["insult target"], "you are not such a blorb": ["insult target negated"],
        "not in a hundred years, blorb": ["insult"], "he said blorb": ["insult target reported"],
        "blorb, they said": ["insult target"], "never hurt you": ["threat target negated"], "not so. blorb": ["insult"],
        "you blorb, never kill": ["insult target", "threat target negated"], "you are kind": [], "": [],
    }
    assert {text: [pattern for pattern, _ in model.matches(text)] for text in patterns} == patterns


def test_words_are_shuffled_before_they_become_terms(spark):
    sample = spark.createDataFrame([("you fool, you fools", True), ("you fool", False)], "text string, toxic boolean")
    support = term_support(sample)
    assert {row.term: (row.toxic, row.clean) for row in support.collect()} == {
        "you": (2, 1), "fool": (1, 1), "fool*": (2, 1), "fools": (1, 0), "fools*": (1, 0)}
    plan = support._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "beside" in line and "term" in line]
