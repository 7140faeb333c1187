"""Translations kept between batches and runs, so that a paid or slow backend is asked once for each text."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.sources.stores import KeyedTable

ENTRY = "language string, text string, translation string, precedence long"


class RememberingBackend:
    """A translation backend that asks ``backend`` only for texts that no earlier batch or run has had translated.

    Answers are stored below ``path`` before they are used. A job that stops later does not pay for them again, and Spark never
    repeats a request to compute a lost partition. The first answer for a text stays. Failures are not stored: the text is asked for again next time.
    """

    def __init__(self, backend, path: str):
        self.backend = backend
        self.table = KeyedTable(path, ["language", "text"], ["precedence"])

    def translate(self, pairs: DataFrame) -> DataFrame:
        """(language, text, translation) of the distinct (language, language_code, text) rows; those that failed are left out."""
        unknown = pairs.join(self.table.lookup(pairs, ENTRY), ["language", "text"], "left_anti")
        if not unknown.isEmpty():
            answers = self.backend.translate(unknown).where("translation IS NOT NULL")
            self.table.merge_batch(answers.select("language", "text", "translation", (-F.unix_micros(F.current_timestamp())).alias("precedence")),
                                   uuid.uuid4().int)
        return self.table.lookup(pairs, ENTRY).select("language", "text", "translation")
