"""Randomised payloads: the Spark decoder and the plain-Python decoder agree on every one."""

from __future__ import annotations

import random

import brute_force as bf
from test_decode import assert_matches_brute_force, spark_decoded

# JSON texts of field values: strings (with escapes), integers, decimals,
# exponents, booleans, nulls, nested values, numeric and date texts.
STRINGS = ['"t1"', '"Caf\\u00e9"', '" padded "', '""', '"x\\"y"', '"\\ud83d\\ude00"', '"17"', '"Café"']
NUMBERS = ["0", "-0", "17", "3000000000", "-2147483649", "2.5", "-2.9", "1e3", "2.5E-2", "12.50", "1.7976931348623157e308"]
OTHERS = ["true", "false", "null", '{"v":1}', "[1,2]", "[]", "{}"]
NUMERIC_TEXT = ['"2.5"', '" 3 "', '"3.9"', '"-7"', '"USD"', '"1e2"', '""', '"+4"', '".5"']
DATES = ['"2024-01-01T00:00:00Z"', '"2024-01-01T05:30:00+05:30"', '"2024-01-01T00:00:00.123456"',
         '"2024-01-01T00:00"', '"2024-02-30T00:00:00Z"', '"2024-01-01 00:00:00"', '"soon"',
         '"2024-01-01T00:00:00.1-0800"', "1704067200123", "-1", "1.5e12"]
POOLS = [STRINGS, NUMBERS, OTHERS, NUMERIC_TEXT, DATES]
# The plain decoder loses the spelling of fractional numbers (1.10, 1e308) in
# text fields, so only integers, whose text is unambiguous, are put there.
TEXT_POOLS = [STRINGS, ["0", "17", "-5", "3000000000"], OTHERS, NUMERIC_TEXT, [d for d in DATES if d != "1.5e12"]]


def payload(r: random.Random) -> bytes:
    keys = list(bf.FIELDS)
    r.shuffle(keys)
    chosen = keys[: r.randint(0, len(keys))]
    if r.random() < 0.1:
        chosen.append(r.choice(["productName", "TransactionId", "x", "couponCode"]))
    if r.random() < 0.1 and chosen:
        chosen.append(r.choice(chosen))
    sep = r.choice([",", ", ", " ,\n"])
    def value(k: str) -> str:
        return r.choice(r.choice(TEXT_POOLS if k in bf.STRINGS else POOLS))

    pairs = [f'"{k}"{r.choice([":", ": ", " : "])}{value(k)}' for k in chosen]
    text = r.choice(["", " ", "\n\t"]) + "{" + sep.join(pairs) + "}" + r.choice(["", " ", " trailing", "\n"])
    data = text.encode("utf-8")
    roll = r.random()
    if roll < 0.04:
        data = data[: r.randint(0, len(data))]
    elif roll < 0.06:
        data = data.replace(b'"', b"'")
    elif roll < 0.08:
        data = data + b"\xff"
    elif roll < 0.09:
        data = b"[" + data + b"]"
    return data


def test_random_payloads_agree(spark):
    r = random.Random(20260301)
    # Made-up payloads for the test, mixing valid records with damaged ones.
    values = [payload(r) for _ in range(3000)]
    assert_matches_brute_force(spark_decoded(spark, values), values)
