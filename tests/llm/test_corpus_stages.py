"""The filtering operators on documents with extra columns, repeated rows and short benchmark items.

All texts are made up for the tests.
"""

from pyspark.sql import functions as F

from grantscope.llm import decontaminate, frames, language, personal_data, simhash

STORY = "the old mill by the river turned slowly while seven quiet herons waited for the evening fish to rise"
QUESTION = "which of the two ferries reaches the far island first when the wind turns against them at noon"
# Names that joins and lookups might use for columns of their own.
CLASHING = ("row", "name", "found_", "first_", "found_key", "found_spans", "id", "print", "spans", "key", "value")


def documents(spark, texts):
    docs = spark.createDataFrame([(k, t) for k, t in texts], "doc_id long, text string")
    for k, column in enumerate(CLASHING):
        docs = docs.withColumn(column, F.lit(k))
    return docs


def stages(spark, docs):
    benchmark = spark.createDataFrame([(1, QUESTION), (2, "The"), (3, "the far island")], "item_id long, text string")
    return [
        simhash.keep_first(spark, docs),
        decontaminate.drop_contaminated(spark, docs, benchmark),
        personal_data.redact(spark, docs),
        language.keep_identified(spark, docs.withColumn("lang", F.lit("en"))).drop("lang"),
    ]


def test_stages_keep_columns_of_any_name(spark):
    docs = documents(spark, [(1, STORY), (2, "We saw: " + QUESTION), (3, "Write to ana@example.org"), (4, None)])
    for kept in stages(spark, docs):
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all([r[c] for c in CLASHING] == list(range(len(CLASHING))) for r in rows)


def test_stages_take_empty_tables(spark):
    docs = documents(spark, [(1, STORY)]).where("false")
    assert [kept.count() for kept in stages(spark, docs)] == [0, 0, 0, 0]


def test_short_benchmark_items_drop_nothing(spark):
    docs = documents(spark, [(1, STORY), (2, "We saw: " + QUESTION), (3, "They rowed to the far island."), (4, None)])
    clean = stages(spark, docs)[1]
    assert sorted(r.doc_id for r in clean.collect()) == [1, 3, 4]


def test_one_of_each_group_stays_once(spark):
    other = "a short note on bread, salt and the price of winter coal in the northern harbour towns last year"
    docs = documents(spark, [(5, STORY), (5, STORY), (7, STORY), (2, other), (None, other), (None, "x y z"), (None, "x y z")])
    kept = sorted(((r.doc_id, r.text) for r in simhash.keep_first(spark, docs).collect()), key=repr)
    assert kept == sorted([(5, STORY), (2, other), (None, "x y z")], key=repr)


def test_texts_that_need_no_change_are_not_moved(spark, tmp_path):
    # Made-up texts: every fourth one is a copy, and every fifth one holds an address.
    words = F.repeat(F.concat(F.sha2(F.when(F.col("id") % 4 == 0, "0").otherwise(F.col("id").cast("string")), 256), F.lit(" ")), 5)
    address = F.when(F.col("id") % 5 == 0, "ana@example.org").otherwise("")
    spark.range(400).select(F.col("id").alias("doc_id"), words.alias("text"), address.alias("address")).coalesce(1).write.parquet(
        f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():  # as if the lists of keys were long
        spark.conf.set(k, v)
    try:
        together = lambda kept: kept.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
        rows, most = together(simhash.keep_first(spark, docs))
        assert rows == 301 and most > 250
        rows, most = together(personal_data.redact(spark, docs.withColumn("text", F.concat("text", "address"))))
        assert rows == 400 and most > 250
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_rows_are_parted_by_a_list_of_keys(spark):
    rows, listed = spark.range(50000).withColumn("n", F.lit(1)), spark.range(0, 50000, 10)
    may, others = frames.part_by_keys(rows, "id", listed)
    found, rest = {r.id for r in may.collect()}, {r.id for r in others.collect()}
    assert found >= set(range(0, 50000, 10)) and len(found) < 10000
    assert not found & rest and len(found | rest) == 50000
    none, every = frames.part_by_keys(rows, "id", listed.where("false"))
    assert none.count() == 0 and every.count() == 50000


def test_numerals_are_no_letters():
    assert [language.has_letter(t) for t in ("½ ²", "", "12_", "一", "٣", "a1", "é")] == [
        False, False, False, True, False, True, True]
