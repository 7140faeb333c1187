import pandas as pd

from contrail.operators.translate import FailingBackend, GlossaryBackend, PandasBackend, translate

CODES = [("spanish", "es"), ("french", "fr"), ("japanese", "jp")]
# A made-up glossary for the test.
GLOSSARY = [("spanish", "bueno", "good"), ("spanish", "no", "not"), ("spanish", "muy", "very"),
            ("spanish", "malo", "bad"), ("french", "bon", "good"), ("french", "pas", "not")]


def _frames(spark):
    codes = dict(CODES)
    glossary = spark.createDataFrame(GLOSSARY, "language string, term string, target string")
    return codes, glossary


def _reviews(spark):
    rows = [(1, "spanish", "no muy bueno."), (2, "spanish", "no muy bueno."), (3, "english", "fine"),
            (4, "french", "pas bon"), (5, "French", "pas bon"), (6, None, "x"), (7, "spanish", None),
            (8, "japanese", "すごい"), (9, "spanish", "hola"), (10, "english", None), (11, "spanish", "")]
    return spark.createDataFrame(rows, "id int, language string, text string")


def test_glossary_translation(spark):
    codes, glossary = _frames(spark)
    memory = spark.createDataFrame([("spanish", "hola", "hello")], "language string, text string, translation string")
    out = {r.id: r.text_translated for r in translate(_reviews(spark), GlossaryBackend(glossary), codes, memory).collect()}
    assert out == {1: "not very good .", 2: "not very good .", 3: "fine", 4: "not good", 5: "Not translated",
                   6: "Not translated", 7: "Not translated", 8: "Not translated", 9: "hello", 10: "Not translated",
                   11: "Not translated"}


def test_backend_sees_each_distinct_text_once(spark):
    codes, _ = _frames(spark)
    memory = spark.createDataFrame([("spanish", "hola", "hello")], "language string, text string, translation string")
    acc = spark.sparkContext.accumulator(0)

    def model(pdf: pd.DataFrame) -> pd.Series:
        acc.add(len(pdf))
        return pdf["text"].str.upper()

    out = translate(_reviews(spark), PandasBackend(model), codes, memory).collect()
    assert {r.id: r.text_translated for r in out}[1] == "NO MUY BUENO."
    # distinct supported texts not in memory: 'no muy bueno.', 'pas bon', 'すごい', ''
    assert acc.value == 4


def test_failing_backend_falls_back(spark):
    codes, _ = _frames(spark)
    out = {r.id: r.text_translated for r in translate(_reviews(spark), FailingBackend(), codes).collect()}
    assert out[3] == "fine" and out[10] == "Not translated"
    assert all(v == "Not translated" for k, v in out.items() if k != 3)


def test_memory_merge_keeps_existing_and_is_idempotent(spark):
    from contrail.operators.translate import merge_translation_memory
    memory = spark.createDataFrame([("spanish", "hola", "hello")], "language string, text string, translation string")
    fresh = spark.createDataFrame([("spanish", "hola", "hi"), ("spanish", "malo", "bad"), ("spanish", "malo", "bad")],
                                  "language string, text string, translation string")
    once = merge_translation_memory(memory, fresh)
    twice = merge_translation_memory(once, fresh)
    assert sorted(tuple(r) for r in once.collect()) == [("spanish", "hola", "hello"), ("spanish", "malo", "bad")]
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())
