"""Finding credentials, also those whose parts only mean something together.

Strong patterns stand alone: a password-like assignment, an access key id, a
long hexadecimal string.  Weak ones (a user or client id, a random-looking key,
an address) are common in harmless text.  They are reported only when a
complementary part lies in the same scope, a stretch of text around them: an
identifier needs a secret, a key needs an identifier or an address, and an
address needs a secret.  The parts are linked by a range window over each
document's spans, an interval join that makes no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.tables import stored

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
#: Kind, its part in a credential, and its pattern; the first three are strong.
PATTERNS = (
    ("assign", "secret", rf"(?i)(password|passwd|secret|token|api_?key){_VALUE}([A-Za-z0-9+/_.=-]+)"),
    ("access", "identifier", r"AKIA[A-Z0-9]{16,}"),
    ("hex", "secret", r"[0-9a-f]{24,}"),
    ("ident", "identifier", rf"(?i)(?<![a-z])(user(name)?|login|client_?id|account_?id){_VALUE}[A-Za-z0-9@._-]{{3,}}"),
    ("key", "secret", r"(?<![A-Za-z0-9+/=])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}={0,2}"),
    ("endpoint", "address", r"(?<![a-z0-9])[a-z][a-z0-9+]{1,15}://[^\x00-\x20\"'<>]+"),
)
STRONG = ("assign", "access", "hex")
MIN_ASSIGNED = 6
_ROLE = {kind: role for kind, role, _ in PATTERNS}


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 200) -> DataFrame:
    """``doc_id, text_key, kind, start, end`` of every reported span.

    Offsets count code points and ``end`` is exclusive.  Matches of one kind do not
    overlap.  ``text_key`` is the text's hash, so that two texts under one id stay
    apart; rows that repeat both count once.  ``scope`` is the largest distance
    between the starts of linked parts.
    """
    text = F.col("scanned")
    suspects = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                    F.col(text_col).alias("scanned"))
        .filter(_any_of(text.rlike(pattern) for _, _, pattern in PATTERNS)),
        "suspects",
    )
    matches = None
    for kind, _, pattern in PATTERNS:
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        rows = suspects.filter(text.rlike(pattern)).select(
            "doc_id", "text_key", F.lit(kind).alias("kind"),
            F.posexplode(F.arrays_zip(gaps.alias("gap"), found.alias("match"))).alias("nth", "m"),
        ).select("doc_id", "text_key", "kind", "nth", "m.gap", "m.match").filter("match IS NOT NULL")
        matches = rows if matches is None else matches.unionByName(rows)

    so_far = Window.partitionBy("doc_id", "text_key", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    value = F.regexp_extract("match", PATTERNS[0][2], 2)
    spans = (
        matches.distinct().withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))
        .filter((F.col("kind") != "assign") | (F.length(value) >= MIN_ASSIGNED))
    )

    around = Window.partitionBy("doc_id", "text_key").orderBy("start").rangeBetween(-scope, scope)
    role = F.create_map(*(F.lit(x) for pair in _ROLE.items() for x in pair))[F.col("kind")]

    def near(part: str) -> Column:
        return F.max(F.col("role") == part).over(around)

    linked = spans.withColumn("role", role).withColumns({part: near(part) for part in ("identifier", "secret", "address")})
    complete = (
        F.col("kind").isin(*STRONG)
        | (F.col("kind").isin("ident", "endpoint") & F.col("secret"))
        | ((F.col("kind") == "key") & (F.col("identifier") | F.col("address")))
    )
    return linked.filter(complete).select("doc_id", "text_key", "kind", "start", "end")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 200) -> DataFrame:
    """One row per document: ``doc_id, found``, an array of ``struct(start, nth, kind, end)`` in text order.

    ``nth`` is the kind's place in :data:`PATTERNS`.  Null and empty texts, and texts
    without secrets, have an empty array.
    """
    nth = F.array_position(F.array(*(F.lit(kind) for kind in _ROLE)), F.col("kind"))
    found = secret_spans(docs, id_col, text_col, scope).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", nth.alias("nth"), "kind", "end"))).alias("found"))
    found = stored(found, "secrets").withColumnRenamed("doc_id", "of")
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("key"))
    same = keyed["doc_id"].eqNullSafe(found["of"]) & (keyed["key"] == found["text_key"])
    return keyed.join(found, same, "left").select("doc_id", F.coalesce("found", F.array()).alias("found"))


def _any_of(conditions) -> Column:
    whole = F.lit(False)
    for condition in conditions:
        whole = whole | condition
    return whole
