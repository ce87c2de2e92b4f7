"""The place key equals trimming, lower-casing, decomposition and removal of combining marks."""

import unicodedata

from pyspark.sql import functions as F

from emporium.functions.text import place_key


def python_key(s):
    s = s.strip().lower()
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))


def test_place_key_matches_unicode_rule(spark):
    names = ["São Paulo", "SAO PAULO ", " sao paulo", "São Paulo", "BRASÍLIA", "brasília\t", "Ñandú",
             "Çàëïõû", "Łódź", "Đồng Nai", "plain", "Йошкар", "Άργος", "Ёлкино"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "c string").select(place_key(F.col("c"))).collect()]
    assert got == [python_key(n) for n in names]
    assert len(set(got[:4])) == 1
