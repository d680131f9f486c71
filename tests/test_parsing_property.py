"""The loader against a plain-Python statement of the line rules, on random
lines drawn from a grammar of good and bad tokens (made up for the test)."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sieve.operators import parsing

WIDTH = 3
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)


def trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def expected(value: str):
    """(reason, label, features) by the loader's rules."""
    if trim(value) == "":
        return "blank", None, None
    toks = value.rstrip(",").split(",")
    feats, cls = toks[:-1], toks[-1]
    label = 0.0 if cls == "anomaly" else 1.0
    if len(feats) != WIDTH:
        return "width", label, None
    tt = [trim(t) for t in feats]
    if not all(DECIMAL.fullmatch(t) or SPECIAL.fullmatch(t) for t in tt):
        return "not_numeric", label, None
    if not all(DECIMAL.fullmatch(t) for t in tt):
        return "not_finite", label, None
    nums = [float(t) for t in tt]
    if not all(math.isfinite(x) for x in nums):
        return "not_finite", label, None
    return None, label, nums


number = st.one_of(
    st.integers(-10**6, 10**6).map(str),
    st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: f"{x:.3f}"),
    st.sampled_from(["1e3", "+3", ".5", "5.", "1.000000e+02", "-0", "1e400", "12.0"]),
)
bad = st.sampled_from(["tcp", "?", "", "-", "null", "NaN", "inf", "-Infinity", "1d", "0x1p3",
                       " 7", "７", "1,5", "1 2"])
pad = st.sampled_from(["", " ", "\t", "  ", "\x01"])
token = st.one_of(number, number, number, bad).flatmap(
    lambda t: st.tuples(pad, st.just(t), pad).map(lambda p: "".join(p)))
cls = st.sampled_from(["anomaly", "normal", "Anomaly", " anomaly", "anomaly.", "flood", ""])
line = st.one_of(
    st.tuples(st.lists(token, min_size=WIDTH - 1, max_size=WIDTH + 1), cls,
              st.sampled_from(["", ",", ",,", " "])).map(
        lambda x: ",".join(x[0] + [x[1]]) + x[2]),
    st.sampled_from(["", "   ", "\t", ",,,", "a,b,c,class"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=200, max_size=200))
def test_loader_matches_rules(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    got = {r["line_id"]: r for r in parsing.annotate_lines(df, WIDTH).collect()}
    for i, v in enumerate(lines):
        reason, label, feats = expected(v)
        r = got[i]
        assert r["reason"] == reason, (v, r["reason"], reason)
        if reason is None:
            assert r["label"] == label and list(r["features"]) == feats, v
