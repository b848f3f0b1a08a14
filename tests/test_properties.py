"""Property tests: decoding and line splitting agree with Python on random input."""

from __future__ import annotations

import base64

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlens.functions import decoded_text, split_fields
from reviewlens.functions.landing import field_at

from tests import brute

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

BODIES = st.lists(
    st.one_of(
        st.binary(max_size=40).map(lambda b: base64.b64encode(b).decode()),
        st.binary(max_size=40).map(lambda b: base64.urlsafe_b64encode(b).decode().rstrip("=")),
        st.text(alphabet="AZaz09+/-_=!\r\n .é", max_size=12),
        st.binary(max_size=12).map(lambda b: base64.b64encode(b"\xff\xfe" + b + b"\xc3").decode()),
    ),
    min_size=50,
    max_size=200,
)

FIELDS = st.lists(
    st.lists(st.text(alphabet='ab"\t,NUL \r', max_size=6), min_size=1, max_size=6),
    min_size=30,
    max_size=100,
)


@SETTINGS
@given(bodies=BODIES)
def test_decoding_matches_python(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = dict(df.select("i", decoded_text("body").alias("t")).collect())
    assert got == {i: brute.decode(b) for i, b in enumerate(bodies)}


def _encode(values, sep):
    out = []
    for v in values:
        if '"' in v or sep in v:
            v = '"' + v.replace('"', '""') + '"'
        out.append(v)
    return sep.join(out)


@SETTINGS
@given(rows=FIELDS)
def test_splitting_matches_python(spark, rows):
    for sep in ("\t", ","):
        lines = [_encode(values, sep) for values in rows]
        df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
        got = {
            r["i"]: (r["n"], [r[f"f{p}"] for p in range(6)])
            for r in df.select(
                "i",
                F.size(split_fields("line", sep)).alias("n"),
                *[field_at(split_fields("line", sep), p).alias(f"f{p}") for p in range(6)],
            ).collect()
        }
        for i, line in enumerate(lines):
            fields = brute.split_line(line, sep)
            assert got[i][0] == len(fields)
            assert got[i][1] == [brute.field(fields, p) for p in range(6)]
