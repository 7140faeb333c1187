import pytest
from pyspark.sql import functions as F

from contrail.operators.scoring import score, score_and_label
from contrail.plans.common import tables, translated_reviews
from contrail.sources.tables import Lexicon
from brute_force import score_text

# A small lexicon and shifters of our own for exact examples.
TERMS = {"great": (800, 800), "good": (600, 500), "best": (1000, 400), "bad": (-600, 700), "terrible": (-900, 1000)}
LEX = Lexicon(TERMS, frozenset({"not", "no", "never"}), {"very": 150})

EXAMPLES = [
    ("great crew", 0.8, 0.8, "Positive"),
    ("terrible food", -0.9, 1.0, "Negative"),
    ("not good", -0.3, 0.5, "Negative"),
    ("very bad seat", -0.9, 1.0, "Negative"),
    ("flight on monday", 0.0, 0.0, "Neutral"),
    ("good crew, bad seat", 0.0, 0.6, "Neutral"),
    ("not very bad", 0.45, 1.0, "Positive"),
    ("NOT Good", -0.3, 0.5, "Negative"),
    ("", 0.0, 0.0, "Neutral"),
    (None, None, None, None),
]


def test_examples(spark):
    df = spark.createDataFrame([(t,) for t, *_ in EXAMPLES], "text_translated string")
    rows = score_and_label(df, LEX).collect()
    for (t, p, s, lab), r in zip(EXAMPLES, rows):
        assert r.polarity == (pytest.approx(p) if p is not None else None), t
        assert r.subjectivity == (pytest.approx(s) if s is not None else None), t
        assert r.sentiment_result == lab, t


def test_matches_brute_force_on_topic(spark, base):
    t = tables(spark, base)
    lex = t.lexicon()
    rows = score(translated_reviews(t), lex).select("text_translated", "polarity", "subjectivity").collect()
    assert rows
    for r in rows:
        p, s = score_text(r.text_translated, lex.terms, lex.negators, lex.intensifiers)
        assert r.polarity == p and r.subjectivity == s, r.text_translated


def test_scores_do_not_depend_on_partitioning(spark, base):
    t = tables(spark, base)
    lex = t.lexicon()
    df = translated_reviews(t)
    a = sorted(tuple(r) for r in score(df, lex).select("partition", "offset", "polarity").collect())
    b = sorted(tuple(r) for r in score(df.repartition(3), lex).select("partition", "offset", "polarity").collect())
    assert a == b


def test_plan_has_one_tokenizer_and_no_python(spark, base):
    t = tables(spark, base)
    df = score_and_label(translated_reviews(t), t.lexicon()).where(F.col("polarity") < 0)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_join_form_agrees_with_embedded_form(spark, base):
    from contrail.operators.scoring import score_join
    t = tables(spark, base)
    df = translated_reviews(t)
    a = sorted(tuple(r) for r in score(df, t.lexicon()).select("partition", "offset", "polarity", "subjectivity").collect())
    b = sorted(tuple(r) for r in score_join(df, t.table("lexicon"), t.table("shifters")).select("partition", "offset", "polarity", "subjectivity").collect())
    assert a == b


def test_large_lexicon_is_joined(spark, small_base, monkeypatch):
    from contrail.plans import common, sentiment, streams
    from contrail.sources import tables as sources
    jobs = (sentiment.review_polarity, sentiment.score_raw_reviews, streams.stream_score_reviews)
    embedded = [sorted(map(str, job(spark, small_base).collect())) for job in jobs]
    tables = sources.LexiconTables(*(common.tables(spark, small_base).table(n) for n in ("lexicon", "shifters")))
    monkeypatch.setattr(sources.ReviewTables, "lexicon", lambda self: tables)
    assert [sorted(map(str, job(spark, small_base).collect())) for job in jobs] == embedded
