import urllib.parse

import pytest

from shelfwise.functions.text import terms
from shelfwise.functions.urls import form_decode, percent_decode
from shelfwise.plans import search as plan


def py_percent_decode(s):
    return urllib.parse.unquote(s.replace("+", "%2B"), errors="replace")


def test_percent_decode_against_python(spark):
    samples = ["C%2B%2B", "100%", "a+b", "%E9t%C3%A9", "%zz%4", "café", "%%41", "ab%", "%C3", "x%2"]
    df = spark.createDataFrame([(s,) for s in samples], "q string")
    got = [r.v for r in df.select(percent_decode("q").alias("v")).collect()]
    assert got == [py_percent_decode(s) for s in samples]
    forms = [r.v for r in df.select(form_decode("q").alias("v")).collect()]
    assert forms == [urllib.parse.unquote_plus(s, errors="replace") for s in samples]


def test_terms_and_stemming(spark):
    df = spark.createDataFrame([("Ponies, CATS & Caresses; bus toes agreed eies aies 42 Stories",)], "t string")
    got = df.select(terms("t").alias("x")).first().x
    assert got == ["pony", "cat", "caresse", "bus", "toe", "agreed", "eie", "aie", "42", "story"]


def _queries(spark, strings):
    return spark.createDataFrame([(i, s, None, None) for i, s in enumerate(strings)],
                                 "query_id bigint, query string, user_id string, asked_at timestamp")


def _products(spark, titles, descriptions=None):
    descriptions = descriptions or [None] * len(titles)
    return spark.createDataFrame([(f"i{i}", t, d, 1.0) for i, (t, d) in enumerate(zip(titles, descriptions))],
                                 "item_id string, title string, description string, price double")


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("root_name", ["sf_small", "sf_odd"])
def test_edit_distance_matches_brute_force(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    got = {(r.query_id, r.position): (r.title, r.distance) for r in plan.rank_by_edit_distance(spark, root).collect()}
    titles = sorted({r.title for r in spark.read.parquet(f"{root}/products.parquet").collect() if r.title is not None})
    want = {}
    for r in spark.read.parquet(f"{root}/search_queries.parquet").collect():
        v = py_percent_decode(r.query)
        if not v.strip() or len(v) < 2:
            continue
        ranked = sorted(titles, key=lambda t: (_levenshtein(v, t), t))[:10]
        for pos, t in enumerate(ranked, 1):
            want[(r.query_id, pos)] = (t, _levenshtein(v, t))
    assert got == want
