"""Reference SQL for reports that plain SQL can state, as an independent check.

Each ``sql/<report>.sql`` file computes the same rows as the Spark job of that
name, written for DuckDB over the tables registered as views under their
names.  Tests run both and compare.
"""

from __future__ import annotations

import os

SQL_FOLDER = os.path.join(os.path.dirname(__file__), "sql")


# A report file whose first line is one of these markers is appended to the
# shared definitions in the named file.
SHARED = {
    "-- uses: transactions": "_transactions.sql",
    "-- uses: raw lines": "_raw_lines.sql",
}


def _read(name: str) -> str:
    with open(os.path.join(SQL_FOLDER, name), encoding="utf-8") as fh:
        return fh.read()


def reference_sql() -> dict[str, str]:
    """Report name -> complete SQL text."""
    out = {}
    for name in sorted(os.listdir(SQL_FOLDER)):
        if name.endswith(".sql") and not name.startswith("_"):
            text = _read(name)
            marker = text.split("\n", 1)[0].strip()
            out[name[:-4]] = _read(SHARED[marker]) + text if marker in SHARED else text
    return out
