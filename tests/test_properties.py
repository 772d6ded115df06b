"""Property tests of the column expressions against plain Python implementations."""

import json
import re
import urllib.parse

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from shelfwise.functions.jsontext import message_envelope
from shelfwise.functions.text import terms
from shelfwise.functions.urls import percent_decode

URLISH = st.lists(st.sampled_from(list("ab%+2FfE9C3xZ é€") + ["%C3%A9", "%E2%82%AC", "%FF", "%2"]),
                  max_size=12).map("".join)
WORDY = st.lists(st.sampled_from(list("aeiousyABS '-.,3é") + ["ies", "es", "ss", "us"]),
                 max_size=30).map("".join)


def py_terms(text):
    out = []
    for t in re.findall(r"[^\W_]+", text.lower()):
        if t.endswith("ies") and not (t.endswith("eies") or t.endswith("aies")):
            t = t[:-3] + "y"
        elif t.endswith("es") and not (t.endswith("aes") or t.endswith("ees") or t.endswith("oes")):
            t = t[:-1]
        elif t.endswith("s") and not (t.endswith("us") or t.endswith("ss")):
            t = t[:-1]
        out.append(t)
    return out


@settings(max_examples=5, deadline=None)
@given(st.lists(URLISH, min_size=40, max_size=40), st.lists(WORDY, min_size=40, max_size=40))
def test_decoding_terms_and_envelopes_match_python(spark, urls, texts):
    df = spark.createDataFrame([(u, t) for u, t in zip(urls, texts)], "u string, t string")
    rows = df.select(percent_decode("u").alias("d"), terms("t").alias("w"),
                     message_envelope(F.col("t")).alias("m")).collect()
    for (u, t), r in zip(zip(urls, texts), rows):
        assert r.d == urllib.parse.unquote(u.replace("+", "%2B"), errors="replace")
        assert list(r.w) == py_terms(t)
        assert r.m == json.dumps({"message": t})
