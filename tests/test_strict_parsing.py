import pytest
from pyspark.sql import functions as F
from contrail.functions.wire import parse_message
from contrail.operators.filters import by_airline, whole_number
from contrail.operators.links import components
from contrail.sources.stores import DocumentStore
from contrail.sources.topics import FileTopic


def value(spark, column):
    return spark.range(1).select(column.alias("v")).first().v


@pytest.mark.parametrize("text", ['{"col_index":"1"} x', "{'col_index':'1'}", '{"col_index":"1"}{"col_index":"2"}', "null", "", "[]"])
def test_only_one_json_object_is_a_message(spark, text):
    assert value(spark, parse_message(F.lit(text))["col_index"]) is None
    assert value(spark, parse_message(F.lit(' {"col_index":"0","col_index":"1"} '))["col_index"]) == "1"


def test_like_escapes_before_ordinary_characters(spark):
    names = spark.createDataFrame([("Corvid Air",), ("100% Air",), ("1000 Air",)], "airline string")
    assert [r.airline for r in by_airline(names, "Corvid\\ Air").collect()] == ["Corvid Air"]
    assert [r.airline for r in by_airline(names, "100\\% A%").collect()] == ["100% Air"]


def test_topics_keep_what_batches_and_several_streams_write(spark, tmp_path):
    source, target = FileTopic(f"{tmp_path}/source"), FileTopic(f"{tmp_path}/target")
    source.write(spark.range(5).select(F.col("id").cast("string").alias("value")))
    target.write(spark.range(3).select(F.lit("batch").alias("value")))
    for job in ("one", "two", "two"):
        stream = source.read_stream(spark).select("value")
        target.write_stream(stream, f"{tmp_path}/{job}").awaitTermination()
    records = target.read(spark).select("partition", "offset").collect()
    assert len(records) == len(set(records)) == 13 and all(r.offset is not None for r in records)


def test_stores_take_batches_of_a_second_checkpoint(spark, tmp_path):
    topic, store = FileTopic(f"{tmp_path}/topic"), DocumentStore(f"{tmp_path}/store")
    topic.write(spark.range(4).select(F.col("id").cast("string").alias("value")))
    for job in ("one", "two"):
        (topic.read_stream(spark).select("offset").writeStream.foreachBatch(lambda df, i: store.write_batch(df, i) and None)
         .option("checkpointLocation", f"{tmp_path}/{job}").trigger(availableNow=True).start().awaitTermination())
    assert store.read(spark).count() == 8


def test_long_chains_are_one_component(spark):
    n = 10_000
    chain = spark.range(n - 1).select(((F.col("id") * 7919) % n).alias("a"), (((F.col("id") + 1) * 7919) % n).alias("b"))
    assert components(chain).groupBy("label").count().collect() == [(0, n - 1)]
