"""Small corpora for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, hash long, node long"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=pick.randint(1, 7))) for _ in range(n)]


def documents(spark, texts, first_id=1):
    """One row per text, with other columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, text, None, f"s{i % 3}" if i % 4 else None, "x", 7, None)
                                  for i, text in enumerate(texts, first_id)], SCHEMA)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, long, repeated and periodic texts, and texts that share a passage."""
    shared = " ".join(words(1, 60))
    return [None, "", " \n\t ", "one", shared, shared, "Ünï çödé " * 40, "a " * 90, " ".join(words(2, 3000)),
            f"{' '.join(words(3, 30))}\n{shared} {' '.join(words(4, 20))}", f"x{shared[5:]}y", "no break " * 30]
