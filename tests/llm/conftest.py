"""Documents built for the tests, among them the odd ones."""

from __future__ import annotations

import pytest

from invented_prose import prose

#: Every operator gets columns that it might use as names itself.
SCHEMA = "doc_id long, text string, part int, value string, hash long, score double, words string, length int"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts: dict | list):
        rows = list(texts.items()) if isinstance(texts, dict) else texts
        return spark.createDataFrame([(*row, 1, "x", 2, 0.5, "y", 3) for row in rows], SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def texts() -> dict:
    long = prose(1, 9000)
    return {
        1: "", 2: None, 3: "a", 4: long, 5: long, 6: long + " end", 7: prose(7, 200), 8: prose(7, 200),
        9: " ".join(["kept first", prose(7, 60), "kept last"]), 10: "Grüße  an\n\nalle \U0001F600 é", 11: " \t ",
        12: prose(12, 200), 13: prose(12, 100) + " other " + " ".join(prose(12, 200).split()[101:]),
    }
