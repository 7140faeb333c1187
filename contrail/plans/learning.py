"""Learning jobs over the sentiment topic's labels."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.learning import marking_phrases, predict_labels, sentiment_classifier, term_polarity
from contrail.operators.quality import label_quality, majority_label
from contrail.operators.scoring import score_and_label
from contrail.operators.themes import with_themes
from contrail.plans.common import scored_reviews, tables, usable_labels
from contrail.schemas import LABELS, NEGATIVE, POSITIVE
from contrail.session import run_dir


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return usable_labels(scored_reviews(tables(spark, base)))


def train_review_sentiment_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Train on records whose offset is not a multiple of 5, save the model, load it back
    and score the held-out records; report per-label and overall hits."""
    data = _labelled(spark, base).select("offset", F.col("text_translated").alias("text"),
                                         F.col("sentiment_result").alias("label"))
    held_out = F.col("offset") % 5 == 0
    model = sentiment_classifier().fit(data.where(~held_out))
    path = run_dir(spark, "sentiment_classifier")
    model.write().save(path)
    scorer = PipelineModel.load(path)
    test = predict_labels(scorer, data.where(held_out))
    hits = test.select("label", (F.col("predicted") == F.col("label")).alias("hit"))
    per_label = hits.groupBy("label").agg(F.count(F.lit(1)).alias("test_records"), F.count_if("hit").alias("correct"))
    overall = hits.agg(F.lit("all").alias("label"), F.count(F.lit(1)).alias("test_records"), F.count_if("hit").alias("correct"))
    return per_label.unionByName(overall)


def learn_term_polarity(spark: SparkSession, base: str) -> DataFrame:
    """Per English word of the labelled reviews: how often it occurs in positive and
    negative ones, a log-odds weight, the mean polarity, and the lexicon's polarity for
    comparison (NULL for words the lexicon lacks: candidates to add). Rare words are included; ``reviews`` tells them."""
    t = tables(spark, base)
    weights = term_polarity(_labelled(spark, base), "text_translated", "sentiment_result", POSITIVE, NEGATIVE, "polarity", min_reviews=1)
    lexicon = t.table("lexicon").select("term", (F.col("polarity_milli") / 1000.0).alias("lexicon_polarity"))
    return weights.join(lexicon.dropDuplicates(["term"]), "term", "left")


def complaint_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Phrases of two or three words that are significantly more frequent in negative reviews than in others."""
    reviews = _labelled(spark, base).select("text_translated", (F.col("sentiment_result") == NEGATIVE).alias("negative"))
    return marking_phrases(reviews, "text_translated", "negative").withColumnsRenamed({"in_marked": "negative_reviews", "in_others": "other_reviews"})


def discover_complaint_themes(spark: SparkSession, base: str, themes: int = 8) -> DataFrame:
    """Each negative review with the theme it is mostly about, as learned from the words of all negative reviews."""
    negative = _labelled(spark, base).where(F.col("sentiment_result") == NEGATIVE)
    return with_themes(negative.select("partition", "offset", "col_index", "airline", "text_translated"), "text_translated", themes)


def _judged(spark: SparkSession, base: str) -> DataFrame:
    """Texts of labelled reviews with the label that most people chose; ties and reviews without votes are left out."""
    judged = tables(spark, base).table("labelled_reviews").where("text IS NOT NULL")
    return judged.select("text", majority_label("labels", LABELS).alias("human")).where("human IS NOT NULL")


def lexicon_quality_on_human_labels(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall of the lexicon scorer per label, against labels given by people."""
    predicted = score_and_label(_judged(spark, base), tables(spark, base).lexicon(), "text")
    return label_quality(predicted, "human", "sentiment_result", LABELS)


def classifier_quality_on_human_labels(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall per label of the classifier that learns from the sentiment topic, against labels given by people."""
    training = _labelled(spark, base).select(F.col("text_translated").alias("text"), F.col("sentiment_result").alias("label"))
    return label_quality(predict_labels(sentiment_classifier().fit(training), _judged(spark, base)), "human", "predicted", LABELS)
