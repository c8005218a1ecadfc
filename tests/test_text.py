"""White-space helpers agree with Python's own notion of white space."""

from pyspark.sql import functions as F

from parcelspark.functions.text import WS_CHARS, squish, strip_ws


def test_white_space_set_is_python_white_space():
    assert WS_CHARS == "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def test_strip_and_squish_match_python(spark):
    odd = ["\u200b", "\ufeff", "x", "\u00ad"]  # zero-width and soft characters are not white space
    samples = [w + w + "a" + w + "b" + w for w in [*WS_CHARS, *odd]] + ["", "  ", None]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = df.select("s", strip_ws("s").alias("strip"), squish("s").alias("squish")).collect()
    for r in got:
        if r.s is None:
            assert r.strip is None and r.squish is None
        else:
            assert r.strip == r.s.strip()
            assert r.squish == " ".join(r.s.split())
    assert df.select(F.count(strip_ws("s"))).first()[0] == len(samples) - 1
