"""Lexicon scoring with valence shifters, and the label.

For each token found in the lexicon (``n`` of them in the text), with ``m`` the percent of
the previous token when it is an intensifier (else 100), and negation when the previous
token is a negator, or is an intensifier preceded by a negator:

    p_i = clamp(polarity_milli * m, -100000, 100000) * (-50 if negated else 100)
    s_i = min(subjectivity_milli * m, 100000)
    polarity     = sum(p_i) / (n * 10^7)       0.0 when n = 0
    subjectivity = sum(s_i) / (n * 10^5)       0.0 when n = 0

Sums are exact integers, so scores (and the label's test for exactly zero) do not depend
on row order or partitioning. NULL text gives NULL scores.

The scorer is one pass over the token array with the lexicon embedded in the plan: no
shuffle, and it runs directly on streams. Its result passes through a generator so that a
filter on a score is not pushed down by copying the tokenizer into the filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.sentiment import label
from contrail.functions import literals as lit
from contrail.functions.text import TOKEN_PATTERN
from contrail.sources.tables import Lexicon, LexiconTables

CLAMP = 100_000
NEGATED, PLAIN = -50, 100
POLARITY_SCALE, SUBJECTIVITY_SCALE = 10_000_000, 100_000


def score_accumulator_sql(toks: str, lex: Lexicon) -> str:
    """SQL for struct(n, pol, subj): lexicon hits and exact integer sums over the array of tokens ``toks``.

    One ``aggregate`` pass carries the two previous tokens, so shifters are looked up
    without indexing back into the array.
    """
    zero = "named_struct('n', 0L, 'pol', 0L, 'subj', 0L)"
    if not lex.terms:
        return f"IF({toks} IS NULL, NULL, {zero})"
    hit = lit.member("_t", lex.terms)
    pol = lit.int_map({t: v[0] for t, v in lex.terms.items()})
    subj = lit.int_map({t: v[1] for t, v in lex.terms.items()})
    prev_int = lit.member("_a.p1", lex.intensifiers)
    m = f"IF({prev_int}, try_element_at({lit.int_map(lex.intensifiers)}, _a.p1), 100)" if lex.intensifiers else "100"
    negated = f"({lit.member('_a.p1', lex.negators)} OR ({prev_int} AND {lit.member('_a.p2', lex.negators)}))"
    p = f"CAST(least(greatest(try_element_at({pol}, _t) * {m}, -{CLAMP}), {CLAMP}) AS BIGINT) * IF({negated}, {NEGATED}L, {PLAIN}L)"
    s_ = f"CAST(least(try_element_at({subj}, _t) * {m}, {CLAMP}) AS BIGINT)"
    init = "named_struct('p1', CAST(NULL AS STRING), 'p2', CAST(NULL AS STRING), 'n', 0L, 'pol', 0L, 'subj', 0L)"
    step = (f"(_a, _t) -> named_struct('p1', _t, 'p2', _a.p1, "
            f"'n', _a.n + IF({hit}, 1L, 0L), "
            f"'pol', _a.pol + IF({hit}, {p}, 0L), "
            f"'subj', _a.subj + IF({hit}, {s_}, 0L))")
    finish = "_a -> named_struct('n', _a.n, 'pol', _a.pol, 'subj', _a.subj)"
    return f"aggregate({toks}, {init}, {step}, {finish})"


def score_accumulator(text: str, lex: Lexicon) -> Column:
    """struct(n, pol, subj) for the text column named ``text``."""
    return F.expr(score_accumulator_sql(f"regexp_extract_all(lower({lit.ident(text)}), {lit.string(TOKEN_PATTERN)}, 0)", lex))


def tokens_polarity(tokens: str, lex: Lexicon) -> Column:
    """Polarity of the array of lower-case tokens in the column named ``tokens``."""
    acc = F.expr(score_accumulator_sql(lit.ident(tokens), lex))
    return _ratio(acc["pol"], acc["n"], POLARITY_SCALE)


def _ratio(total: Column, n: Column, scale: int) -> Column:
    return F.when(n == 0, F.lit(0.0)).otherwise(total.cast("double") / (n * F.lit(scale)))


def score(df: DataFrame, lex: Lexicon | LexiconTables, text_col: str = "text_translated",
          polarity_col: str = "polarity", subjectivity_col: str = "subjectivity") -> DataFrame:
    """Add polarity and subjectivity (doubles) computed from ``text_col``. A lexicon given as tables is joined,
    which a stream can only do batch by batch."""
    if isinstance(lex, LexiconTables):
        return score_join(df, lex.lexicon, lex.shifters, text_col, polarity_col, subjectivity_col)
    acc = score_accumulator(text_col, lex)
    staged = df.select("*", F.inline(F.array(F.struct(acc.alias("_score")))))
    s = F.col("_score")
    return staged.select(
        *[F.col(c) for c in df.columns if c not in (polarity_col, subjectivity_col)],
        _ratio(s["pol"], s["n"], POLARITY_SCALE).alias(polarity_col),
        _ratio(s["subj"], s["n"], SUBJECTIVITY_SCALE).alias(subjectivity_col))


def score_join(df: DataFrame, lexicon: DataFrame, shifters: DataFrame | None = None,
               text_col: str = "text_translated", polarity_col: str = "polarity",
               subjectivity_col: str = "subjectivity") -> DataFrame:
    """The same scores with the lexicon as a table, for lexicons too large to embed.

    Each distinct text is scored once: its tokens are exploded with their two
    predecessors, joined to the lexicon and shifters (broadcast when their size is
    checked small, shuffled otherwise), and summed back per text. Rows then join the
    scores on the text's hash key, which adaptive execution splits when one text is very
    frequent.
    """
    from contrail.sources.tables import sized_broadcast
    key = F.sha2(F.col(text_col), 256)
    texts = df.where(F.col(text_col).isNotNull()).select(key.alias("_k"), F.col(text_col).alias("_text")).distinct()
    toks = texts.select("_k", F.posexplode(F.regexp_extract_all(F.lower("_text"), F.lit(TOKEN_PATTERN), 0)).alias("_i", "_t"))
    ctx = texts.select("_k", F.regexp_extract_all(F.lower("_text"), F.lit(TOKEN_PATTERN), 0).alias("_a"))
    lex = sized_broadcast(lexicon.select(F.col("term").alias("_t"), "polarity_milli", "subjectivity_milli").dropDuplicates(["_t"]), 1_000_000)
    hits = toks.join(lex, "_t").join(ctx, "_k").select(
        "_k", "polarity_milli", "subjectivity_milli",
        F.get(F.col("_a"), F.col("_i") - 1).alias("_p1"), F.get(F.col("_a"), F.col("_i") - 2).alias("_p2"))
    if shifters is not None:
        ints = sized_broadcast(shifters.where(F.col("kind") == "intensifier").select(F.col("term").alias("_p1"), F.col("percent").alias("_m")).dropDuplicates(["_p1"]), 1_000_000)
        negs = shifters.where(F.col("kind") == "negator").select("term").dropDuplicates(["term"])
        neg1 = sized_broadcast(negs.select(F.col("term").alias("_p1"), F.lit(True).alias("_n1")), 1_000_000)
        neg2 = sized_broadcast(negs.select(F.col("term").alias("_p2"), F.lit(True).alias("_n2")), 1_000_000)
        hits = hits.join(ints, "_p1", "left").join(neg1, "_p1", "left").join(neg2, "_p2", "left")
    else:
        hits = hits.select("*", F.lit(None).cast("int").alias("_m"), F.lit(None).cast("boolean").alias("_n1"),
                           F.lit(None).cast("boolean").alias("_n2"))
    m = F.coalesce(F.col("_m"), F.lit(100))
    negated = F.coalesce(F.col("_n1"), F.lit(False)) | (F.col("_m").isNotNull() & F.coalesce(F.col("_n2"), F.lit(False)))
    p = F.least(F.greatest(F.col("polarity_milli") * m, F.lit(-CLAMP)), F.lit(CLAMP)).cast("long") * F.when(negated, F.lit(NEGATED)).otherwise(F.lit(PLAIN))
    s_ = F.least(F.col("subjectivity_milli") * m, F.lit(CLAMP)).cast("long")
    sums = hits.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"), F.sum(p).alias("_pol"), F.sum(s_).alias("_subj"))
    joined = df.withColumn("_k", key).join(sums, "_k", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    text_null = F.col(text_col).isNull()
    return joined.select(
        *[F.col(c) for c in df.columns if c not in (polarity_col, subjectivity_col)],
        F.when(text_null, F.lit(None).cast("double")).otherwise(_ratio(F.coalesce(F.col("_pol"), F.lit(0)), n, POLARITY_SCALE)).alias(polarity_col),
        F.when(text_null, F.lit(None).cast("double")).otherwise(_ratio(F.coalesce(F.col("_subj"), F.lit(0)), n, SUBJECTIVITY_SCALE)).alias(subjectivity_col))


def score_and_label(df: DataFrame, lex: Lexicon | LexiconTables, text_col: str = "text_translated") -> DataFrame:
    """Add polarity, subjectivity and sentiment_result."""
    scored = score(df, lex, text_col)
    return scored.withColumn("sentiment_result", label("polarity"))
