from contrail.operators.learning import predict_labels, sentiment_classifier, term_polarity
from contrail.plans import learning


def test_classifier_held_out_accuracy(spark, base):
    rows = {r.label: (r.test_records, r.correct) for r in learning.train_review_sentiment_classifier(spark, base).collect()}
    total, correct = rows["all"]
    assert total == sum(v[0] for k, v in rows.items() if k != "all")
    assert correct / total >= 0.75


def test_classifier_learns_negation(spark):
    # Made-up labelled sentences for the test.
    data = [("good food", "Positive"), ("great crew", "Positive"), ("not good food", "Negative"),
            ("bad seat", "Negative"), ("not great crew", "Negative"), ("good seat", "Positive")] * 20
    df = spark.createDataFrame(data, "text string, label string")
    model = sentiment_classifier(features=1 << 12).fit(df)
    test = spark.createDataFrame([("not good",), ("good",)], "text string")
    assert [r.predicted for r in predict_labels(model, test).collect()] == ["Negative", "Positive"]


def test_term_polarity_signs(spark):
    data = [("awful delay", "Negative", -0.5), ("lovely crew", "Positive", 0.5)] * 10
    df = spark.createDataFrame(data, "t string, y string, p double")
    out = {r.term: r.log_odds for r in term_polarity(df, "t", "y", "Positive", "Negative", "p").collect()}
    assert out["awful"] < 0 < out["lovely"]


def test_learned_terms_include_rare_words(spark, small_base):
    from contrail.plans.learning import learn_term_polarity
    assert learn_term_polarity(spark, small_base).where("reviews = 1").count() > 0
