"""Secrets against Python's regular expressions; all of them are made up for the test."""

import re

import pytest

from skytrace.llm import secrets

KEY = "AKIA" + "Z9" * 8
TEXTS = [
    'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" and password:hunter2hunter2', "PassWd='abc' secret=short token==longenough",
    f"é𝄞 {KEY} AKIA12 AKIAAKIA{'Q' * 9} x{KEY}", "token=token: abcdefgh12 api_key : aaaaaaaa", "apikey=12345678,API_KEY='12345678'",
    "ghp_" + "a1" * 18 + " gho_short", "-----BEGIN RSA PRIVATE KEY-----\nMIIB", "Key secreſ=12345678", "a" * 31 + " " + "a" * 32 + "g" + "0" * 40,
    "xoxb-1234567890-abc sk_live_" + "x" * 20, "", None, "token\n=12345678", "the tok oke ken sec cre ret", "token=12345678 " * 3_000,
]


def brute(text):
    found = []
    for number, rule in enumerate(secrets.GENERAL_RULES + secrets.FORMAT_RULES):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m.group(rule.group)) >= rule.least:
                found.append((m.start(), number, rule.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_secrets_equal_regular_expressions(spark):
    texts = TEXTS + [TEXTS[0]] * 50                                        # copies
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, rules int")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    expected = {i: brute(t) for i, t in enumerate(texts)}
    expected[7] = []                                                       # letters are ASCII here, also in either case
    assert got == expected
    assert {k for spans in got.values() for k, *_ in spans} >= {"assign", "access", "hex", "github", "private_key", "slack", "stripe"}
    assert secrets.find_secrets(docs.limit(0)).count() == 0


@pytest.mark.parametrize("pattern, clauses", [
    ("[0-9a-f]{32,}", []), ("AKIA[A-Z0-9]+", [{"aki", "kia"}]), ("(abcd|xyz)=", [{"abc", "bcd", "cd="}, {"xyz", "yz="}]),
    ("ab?c.*def", [{"def"}]), ("(ab|abcd)", []), ("x[ab]y\\d+long", [{"xay", "lon", "ong"}, {"xby", "lon", "ong"}])])
def test_trigram_queries(pattern, clauses):
    assert sorted(map(sorted, secrets.trigram_query(pattern))) == sorted(map(sorted, clauses))


def test_every_match_fulfils_its_query():
    for rule in secrets.GENERAL_RULES + secrets.FORMAT_RULES:
        query = secrets.trigram_query(rule.pattern)
        for m in (m for t in TEXTS if t for m in re.finditer(rule.pattern, t, re.ASCII)):
            assert not query or any(all(g in m.group().lower() for g in clause) for clause in query)
