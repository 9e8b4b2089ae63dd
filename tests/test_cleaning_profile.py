import datetime as dt

from pyspark.sql import functions as F

from featurelab.operators import cleaning as C


def test_age_boundaries(spark):
    df = spark.createDataFrame([(-1,), (0,), (99,), (100,), (None,)], "edad int")
    assert [r[0] for r in C.nullify_out_of_range(df, "edad").collect()] == [None, 0, 99, None, None]


def test_rare_collapse_threshold_is_inclusive_and_null_stays(spark):
    rows = [("a",)] * 999 + [("b",)] * 1000 + [(None,)] * 3
    df = spark.createDataFrame(rows, "g string")
    m = {r["g"]: r["mapped_to"] for r in C.rare_category_map(df, "g", 1000).collect()}
    assert m == {"a": "Otros", "b": "b"}
    out = C.collapse_rare_categories(df, "g", 1000).groupBy("g").count().collect()
    assert {r["g"]: r["count"] for r in out} == {"Otros": 999, "b": 1000, None: 3}


def test_a_value_in_most_rows_is_spread_over_tasks(spark, monkeypatch):
    rows = spark.range(40_000).selectExpr("case when id % 10 > 0 then 'hot' when id % 20 = 0 then 'warm' when id % 30 = 0 then null else concat('r', id) end g", "id")
    expected = {(r["g"], r["n"]) for r in C.collapse_rare_categories(rows, "g").groupBy("g").agg(F.count("*").alias("n")).collect()}
    assert {g for g, _ in expected} == {"hot", "warm", "Otros", None}
    monkeypatch.setattr(C, "BROADCAST_BYTES", -1)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        shuffled = C.collapse_rare_categories(rows, "g").withColumn("task", F.spark_partition_id())
        tasks = shuffled.groupBy("g", "task").agg(F.count("*").alias("n")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {(g, sum(r["n"] for r in tasks if r["g"] == g)) for g, _ in expected} == expected
    hot = [r["n"] for r in tasks if r["g"] == "hot"]
    assert len(hot) > 1 and max(hot) < 0.6 * sum(hot)
