"""Text steps agree with Python's string semantics (property tests)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.functions.text import clean, strip

WHITESPACE = [c for c in map(chr, range(0x3001)) if c.isspace()]
TEXT = st.text(alphabet=st.sampled_from(WHITESPACE + list("ab.é€ ")), max_size=30)


@settings(max_examples=40, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_strip_and_clean_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", strip("t").alias("s"), clean("t").alias("c")).collect()
    for r in rows:
        assert r.s == r.t.strip()
        expected = " ".join(r.t.replace("\n", "").split())
        assert r.c == expected
        assert clean(F.lit(r.c)) is not None


def test_clean_is_idempotent(spark):
    df = spark.createDataFrame([("  a  b\n\nc \r d  ",)], "t string")
    once = df.select(clean("t").alias("c"))
    twice = once.select(clean("c").alias("c"))
    assert once.collect() == twice.collect() == [once.collect()[0]]
    assert once.collect()[0].c == "a bc d"
