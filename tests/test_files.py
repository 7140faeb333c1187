import pytest

from contrail.schemas import RAW_FIELDS
from contrail.sources.files import read_reviews_csv, write_reviews_csv


def test_review_file_round_trip_with_hard_cells(spark, tmp_path):
    # Made-up review rows with pipes, quotes, line breaks, empty strings and NULLs; both of the last read as NULL.
    rows = [("1", "Lisbon", "2024-01-02 00:00:00.000000", "Air | One", 'said "no"\nthen left|ok', "english"),
            ("2", "", None, "B", "", None),
            (" 3", "São Paulo", "nan", "C", "  spaced  ", "spanish"),
            ("4", "x", "y", "z", "a\r\nb\tc", " french")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_FIELDS))
    # Columns in another order plus an extra column, as a real export has them.
    shuffled = df.select("language", "airline", "col_index", "flight_date", "departure_city", RAW_FIELDS[4]).withColumn("seat_type", df.col_index)
    path = str(tmp_path / "reviews")
    write_reviews_csv(shuffled, path, single_file=True)
    back = read_reviews_csv(spark, path)
    assert back.columns == list(RAW_FIELDS)
    expected = [tuple(cell or None for cell in row) for row in rows]
    assert sorted(tuple(r) for r in back.collect()) == sorted(expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_large_file_is_read_by_many_tasks(spark, tmp_path, line_end):
    # Made-up rows: cells with line breaks longer than a block, stray quotes, doubled quotes and empty lines in cells.
    texts = ["plain", '"a ""b""\n\n|c"', '5" seat', '""', '"' + "long\n" * 60 + '"', '"""\n"""', "", '"\n"', '"x|""\r\n"']
    rows = [(str(i), "Lisbon", "2024", "Ä", texts[i * i % 11 % 9], "") for i in range(300)]
    path = tmp_path / "reviews.csv"
    path.write_bytes(line_end.join(["|".join(RAW_FIELDS), "", *map("|".join, rows), ""]).encode())
    sizes = {"spark.sql.files.maxPartitionBytes": "150", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, size in sizes.items():
            spark.conf.set(name, size)
        back = read_reviews_csv(spark, str(path))
        assert back.rdd.getNumPartitions() > 50
        got = back.collect()
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
    def cell(text):
        return (text[1:-1].replace('""', '"') if text.startswith('"') else text) or None
    assert sorted(map(tuple, got), key=lambda r: int(r[0])) == [tuple(map(cell, row)) for row in rows]
