import pytest

from contrail.functions import text

# [input, expected] pairs for the full cleaning chain.
CLEAN_CASES = [
    ("  Late\r\n\tFLIGHT ", " late flight "),
    ("see HTTPS://x.example/a, now", "see  now"),
    ("www.example.com", "www.example.com"),
    ("a [[page|label]] b [[c]]", "a  b "),
    ("a [[open", "a [[open"),
    ("a [[x]y]]", "a [[x]y]]"),
    ('""fine"" and "ok"', 'fine and "ok"'),
    ("A B", "a b"),
    ("PÉSSIMO", "péssimo"),
    ("", ""),
    (None, None),
    ("x\x0by\x0cz", "x y z"),
    ("http://a.b/c\td", " d"),
    ('""""', ""),
    ('"""', '"'),
]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


def test_clean_cases(spark):
    got = _apply(spark, text.clean, [c[0] for c in CLEAN_CASES])
    assert got == [c[1] for c in CLEAN_CASES]


def test_steps_one_by_one(spark):
    assert _apply(spark, text.collapse_whitespace, ["a \t\r\n b", "a  b", " x "]) == ["a b", "a  b", " x "]
    assert _apply(spark, text.strip_wiki_links, ["[[a]][[b|c]]x", "[[a]b]]"]) == ["x", "[[a]b]]"]
    assert _apply(spark, text.strip_urls, ["go https://x.y/z now", "HTTP://X", "http://"]) == ["go  now", "HTTP://X", ""]
    assert _apply(spark, text.strip_doubled_quotes, ['a""b', '"a"']) == ["ab", '"a"']
    assert _apply(spark, text.lowercase, ["ÀÉÎ Straße 1!"]) == ["àéî straße 1!"]


def test_cleaning_is_not_idempotent(spark):
    once = _apply(spark, text.clean, ['"""""" x'])[0]
    twice = _apply(spark, lambda c: text.clean(text.clean(c)), ['"""""" x'])[0]
    assert once == ' x' and twice == ' x'
    once = _apply(spark, text.clean, ['[["]]"'])[0]
    assert once == '"'


@pytest.mark.parametrize("value,expected", [
    ("not very bad.", ["not", "very", "bad", "."]),
    ("it's ok, fine!", ["it's", "ok", ",", "fine", "!"]),
    ("飞机 很好", ["飞机", "很好"]),
    ("", []),
])
def test_tokens(spark, value, expected):
    df = spark.createDataFrame([(value,)], "t string")
    assert df.select(text.tokens("t")).first()[0] == expected


def test_lowercase_special_cases_match_unicode_rules(spark):
    values = ["İSTANBUL", "ΟΔΟΣ ΚΑΛΟΣ", "ÀÉÎ STRASSE ǅ", "Ⅻ ǈ"]
    assert _apply(spark, text.lowercase, values) == [v.lower() for v in values]
