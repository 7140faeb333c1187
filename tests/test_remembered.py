"""Translations that are kept between batches and runs."""

from pyspark.sql import functions as F
from test_raw_queries import base_path

from contrail.operators.decode import decode
from contrail.plans.common import glossary_backend, tables
from contrail.schemas import NOT_TRANSLATED, TEXT, TRANSFORMED_FIELDS
from contrail.sources.remembered import RememberingBackend
from contrail.sources.topics import FileTopic
from contrail.streaming import jobs


class Recorder:
    """Notes each text that it is asked for; fails for texts that hold ``broken``."""

    def __init__(self, backend=None, broken="\0"):
        self.backend, self.broken, self.asked = backend, broken, []

    def translate(self, pairs):
        self.asked += [(r.language, r.text) for r in pairs.collect()]
        if self.backend:
            return self.backend.translate(pairs)
        return pairs.withColumn("translation", F.when(~F.col("text").contains(self.broken), F.upper("text")))


def test_known_texts_are_not_asked_for_again(spark, tmp_path):
    def pairs(*texts):
        return spark.createDataFrame([("German", "de", t) for t in texts], "language string, language_code string, text string")

    def translated(recorder, *texts):
        rows = RememberingBackend(recorder, f"{tmp_path}/memory").translate(pairs(*texts)).collect()
        assert len(rows) == len({r.text for r in rows})
        return {r.text: r.translation for r in rows}

    first, later, last = Recorder(broken="x"), Recorder(), Recorder()
    assert translated(first, "ab", "ax", "") == {"ab": "AB", "": ""}
    assert translated(later, "ab", "ax", "neu") == {"ab": "AB", "ax": "AX", "neu": "NEU"}
    assert sorted(later.asked) == [("German", "ax"), ("German", "neu")]
    assert translated(last, "neu", "ab") == {"ab": "AB", "neu": "NEU"} and translated(last) == {} and last.asked == []


def test_stream_asks_once_for_each_text(spark, tmp_path):
    t = tables(spark, base_path("sf0.001"))
    rows = t.table("review_messages")
    for part in range(2):
        rows.where(F.col("offset") % 2 == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
    source, asked, results = FileTopic(f"{tmp_path}/topic", max_files_per_trigger=1), [], []
    for run in ("first", "second", "plain"):
        recorder = Recorder(glossary_backend(t))
        backend = glossary_backend(t) if run == "plain" else RememberingBackend(recorder, f"{tmp_path}/memory")
        out = FileTopic(f"{tmp_path}/{run}")
        jobs.await_all(jobs.run_transform(spark, source, out, backend, t.language_codes(), t.translation_memory(), f"{tmp_path}/checkpoint-{run}"))
        asked.append(recorder.asked)
        results.append(sorted(map(str, decode(out.read(spark), "transformed", keep=()).select(*TRANSFORMED_FIELDS).collect())))
    assert len(asked[0]) == len(set(asked[0])) > 0 and results[0] == results[1] == results[2]
    out = decode(FileTopic(f"{tmp_path}/plain").read(spark), "transformed", keep=()).where(F.col("text_translated") == NOT_TRANSLATED)
    failed = {(r["language"], r[TEXT]) for r in out.collect()}
    assert set(asked[1]) == set(asked[0]) & failed != set(asked[0])  # only texts without a translation are tried again
