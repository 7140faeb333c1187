import datetime as dt

from contrail.functions.sentiment import label


def test_label_edges(spark):
    values = [-0.0001, 0.0, -0.0, 0.0001, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    assert [r[0] for r in df.select(label("p")).collect()] == ["Negative", "Neutral", "Neutral", "Positive", None, None]


def test_default_language_codes_equal_the_table(spark, base):
    from contrail.functions.language import DEFAULT_LANGUAGE_CODES
    from contrail.plans.common import tables
    assert tables(spark, base).language_codes() == DEFAULT_LANGUAGE_CODES
