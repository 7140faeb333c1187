"""Learning from labelled reviews: a text classifier and per-word polarity weights."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer,
                                StringIndexerModel)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import literals as lit
from contrail.functions.text import WORD_PATTERN, words
from contrail.operators.aspects import CLAUSE_END


def sentiment_classifier(text_col: str = "text", label_col: str = "label", features: int = 1 << 18,
                         smoothing: float = 0.5) -> Pipeline:
    """Word and word-pair counts, hashed, into multinomial naive Bayes. Word pairs carry
    negation ('not good') and intensity ('very bad'). Training is one aggregation over
    the data, however large, and the model is a fixed-size matrix."""
    tok = RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=WORD_PATTERN, gaps=False, toLowercase=True)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    grams = SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _grams FROM __THIS__")
    tf = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=features)
    index = StringIndexer(inputCol=label_col, outputCol="_label", handleInvalid="skip")
    nb = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                    smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[tok, pairs, grams, tf, index, nb])


def predict_labels(model: PipelineModel, df: DataFrame, out_col: str = "predicted") -> DataFrame:
    """Apply a trained classifier to records with or without labels; adds the predicted
    label as text."""
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    scorer = PipelineModel(stages=[s for s in model.stages if s is not indexer])
    to_label = IndexToString(inputCol="_prediction", outputCol=out_col, labels=indexer.labels)
    scored = to_label.transform(scorer.transform(df))
    return scored.drop("_words", "_pairs", "_grams", "_features", "_label", "rawPrediction",
                       "probability", "_prediction")


def term_polarity(labelled: DataFrame, text_col: str, label_col: str, positive: str, negative: str,
                  polarity_col: str | None = None, min_reviews: int = 5) -> DataFrame:
    """Per word: reviews containing it, how many are positive or negative, a smoothed
    log-odds weight (positive over negative) and the mean polarity of those reviews."""
    per_doc = labelled.select(F.col(label_col).alias("_y"),
                              (F.col(polarity_col) if polarity_col else F.lit(None).cast("double")).alias("_p"),
                              F.array_distinct(words(text_col)).alias("_w"))
    totals = per_doc.agg(F.count_if(F.col("_y") == positive).alias("P"), F.count_if(F.col("_y") == negative).alias("N")).first()
    per_term = (per_doc.select("_y", "_p", F.explode("_w").alias("term"))
                .groupBy("term").agg(F.count(F.lit(1)).alias("reviews"),
                                     F.count_if(F.col("_y") == positive).alias("positive"),
                                     F.count_if(F.col("_y") == negative).alias("negative"),
                                     F.avg(F.when(~F.isnan("_p"), F.col("_p"))).alias("mean_polarity"))
                .where(F.col("reviews") >= min_reviews))
    p_total, n_total = float(totals.P), float(totals.N)
    weight = (F.log((F.col("positive") + 0.5) / F.lit(p_total + 1.0)) - F.log((F.col("negative") + 0.5) / F.lit(n_total + 1.0)))
    return per_term.select("term", "reviews", "positive", "negative", weight.alias("log_odds"), "mean_polarity")


def marking_phrases(df: DataFrame, text_col: str, marked: str, critical: float = 10.83) -> DataFrame:
    """Phrases of two or three words within a clause that rows with ``marked`` true hold significantly more often than others.

    Gives ``phrase``, ``in_marked`` and ``in_others`` (rows that hold it) and ``g2``, the log-likelihood ratio of the four counts,
    which exceeds ``critical``; 10.83 is met by chance once in a thousand phrases. Phrases are counted before they are compared.
    """
    grams = ", ".join(f"IF(size(_w) < {n}, array(), transform(sequence(1, size(_w) - {n - 1}), _i -> array_join(slice(_w, _i, {n}), ' ')))" for n in (2, 3))
    phrases = F.expr(f"array_distinct(flatten(transform(transform(split(lower({lit.ident(text_col)}), {lit.string(CLAUSE_END)}), "
                     f"_c -> regexp_extract_all(_c, {lit.string(WORD_PATTERN)}, 0)), _w -> concat({grams}))))")
    total = df.agg(F.count_if(marked).alias("marked"), F.count_if(~F.col(marked)).alias("others")).first()
    counts = (df.select(marked, F.explode(phrases).alias("phrase")).groupBy("phrase")
              .agg(F.count_if(marked).alias("in_marked"), F.count_if(~F.col(marked)).alias("in_others")))
    everything, held = F.lit(float(total.marked + total.others)), F.col("in_marked") + F.col("in_others")
    g2 = F.lit(0.0)
    for observed, kind, share in (("in_marked", total.marked, held), ("in_others", total.others, held)):
        for count, rows in ((F.col(observed), share), (F.lit(kind) - F.col(observed), everything - share)):
            g2 = g2 + F.when(count > 0, 2 * count * F.ln(count * everything / (F.lit(float(kind)) * rows))).otherwise(0.0)
    more = F.col("in_marked") * total.others > F.col("in_others") * total.marked
    return counts.where(more).withColumn("g2", g2).where(F.col("g2") > critical)
