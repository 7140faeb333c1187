"""License notices in texts, found by diagonal voting. DataFrame functions only.

Every pair of neighbouring words of a text is joined by its hash to the places where known phrases and notices
have that pair. Place in the text less place in the template is the diagonal of a hit: a faithful quote puts all its
hits on one, and each word added or left out moves the rest to a neighbouring one. So hits are counted by
diagonal, neighbouring diagonals are merged, and the merged span has to hold enough of the template.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.words import KEY, keyed_rows
from contrail.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Names of licenses, each with its label. A text has to hold all their words in a row.
COMMON_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
}
# Sentences that licenses ask to be quoted, by label. A text may differ from them in some words.
NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
              "with the License. You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the Software), to deal in the Software without restriction",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
}

SHARE = 0.7
FEWEST_VOTES = 2
SHIFT = 4


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.translate(text, LETTERS, LETTERS.lower()), F.lit(WORD), F.lit(0))


def _pairs(rows: DataFrame, words: str) -> DataFrame:
    """``rows`` with one row for each two neighbouring words: ``place``, ``word``, ``next`` and their ``hash``."""
    others = [c for c in rows.columns if c != words]
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    found = rows.select(*others, F.posexplode(F.arrays_zip(F.col(words).alias("word"), following.alias("next"))).alias("place", "pair"))
    return found.select(*others, "place", "pair.word", "pair.next", F.xxhash64("pair.word", "pair.next").alias("hash")).where("next IS NOT NULL")


def templates(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """(``template``, ``label``, ``exact``, ``votes``, ``words``): ``votes`` is how many pairs of words a template has."""
    listed = [(text, label, True) for text, label in phrases.items()] + [(text, label, False) for label, text in notices.items()]
    rows = F.array(*(F.struct(*(F.lit(x).alias(name) for name, x in zip(("template", "label", "exact"), row, strict=True))) for row in listed))
    return (spark.range(1).select(F.inline(rows)).withColumn("words", _words("template"))
            .select("template", "label", "exact", (F.size("words") - 1).alias("votes"), "words"))


def license_spans(documents: DataFrame, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """Where ``documents`` (``doc_id``, ``text``) quote a phrase, or most of a notice.

    One row per span, (``id``, ``tag``, ``template``, ``label``, ``start``, ``end``, ``share``): ``start`` and ``end`` count
    words from 0, ``end`` exclusive, ``share`` is how much of the template's word pairs the span holds. Phrases need two
    words or more. ``id`` and ``tag`` name the text, as in ``keyed_rows``; equal rows of one document share their spans.
    Null and empty texts have none.
    """
    spark = documents.sparkSession
    # As large as the mappings given, which the caller holds in memory.
    known = F.broadcast(_pairs(templates(spark, phrases, notices), "words").withColumnsRenamed({"place": "at", "word": "word_", "next": "next_"}))
    words = keyed_rows(documents).select(*KEY, F.inline(F.array(F.struct(_words("text").alias("words")))))
    hits = (_pairs(words, "words").join(known, "hash").where("word = word_ AND next = next_")
            .withColumn("diagonal", F.col("place") - F.col("at")))
    template = ["template", "label", "exact", "votes"]
    diagonals = (hits.groupBy(*KEY, *template, "diagonal")
                 .agg(F.collect_set("at").alias("held"), F.min("place").alias("start"), (F.max("place") + 2).alias("end"))
                 .where(F.size("held") >= F.when(F.col("exact"), F.col("votes")).otherwise(FEWEST_VOTES)))
    along = Window.partitionBy(*KEY, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT), F.lit(True))
    merged = (diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along))
              .groupBy(*KEY, *template, "span")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("held"), F.min("start").alias("start"), F.max("end").alias("end")))
    share = F.col("held") / F.col("votes")
    return (merged.where((share >= SHARE) & (F.col("end") - F.col("start") <= F.col("votes") / SHARE + 1))
            .select(*KEY, "template", "label", "start", "end", share.alias("share")))


def license_report(spark: SparkSession, base: str) -> DataFrame:
    """License notices of every document, to keep texts out of a corpus or credit them.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the names in ``COMMON_PHRASES`` alone; ``labels`` and
    ``score``, the greatest share of a template that was found, of all phrases and notices.
    """
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    spans = license_spans(documents, COMMON_PHRASES | MORE_PHRASES, NOTICES)
    common = F.col("template").isin(*COMMON_PHRASES)
    found = spans.groupBy(*KEY).agg(
        F.count_if(common).alias("n_base"),
        F.min(F.when(common, F.col("start"))).cast("long").alias("first_word"), F.max(F.when(common, F.col("start"))).cast("long").alias("last_word"),
        F.collect_set(F.when(common, F.col("label"))).alias("base_labels"), F.collect_set("label").alias("labels"), F.max("share").alias("score"))
    listed = [F.coalesce(F.array_join(F.array_sort(c), ","), F.lit("")).alias(c) for c in ("base_labels", "labels")]
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD.replace(r"\x60", r"\x40\x5B-\x60"))).cast("long")
    return (keyed_rows(documents).select(*KEY, "doc_id", n_words.alias("n_words")).join(found, list(KEY), "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word", *listed,
                    F.coalesce("score", F.lit(0.0)).alias("score")))
