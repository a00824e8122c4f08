import zlib

from audience_engine.operators import seeds as sd


def ids(spark, values):
    return spark.createDataFrame([(v,) for v in values], "customer_id string")


def test_another_salt_draws_other_ids(spark):
    df = ids(spark, [f"K{n}" for n in range(400)])
    draws = [{r.customer_id for r in sd.salted_sample(df, "customer_id", 40, salt).collect()}
             for salt in ("spring", "spring", "autumn")]
    assert draws[0] == draws[1] != draws[2]
    assert len(draws[2]) == 40


def test_salted_order_matches_crc32_and_ignores_partitioning(spark):
    values = [f"CIF{i:010d}" for i in range(3000)]
    expected = sorted(values, key=lambda v: (zlib.crc32((v + "s").encode("utf-8")), v))[:777]
    for parts in (1, 7):
        df = ids(spark, values).repartition(parts)
        got = sd.salted_sample(df, "customer_id", 777, "s").orderBy("position").collect()
        assert [r.customer_id for r in got] == expected
        assert [r.position for r in got] == list(range(1, 778))


def test_holdout_and_pool_partition_the_ids(spark):
    df = ids(spark, [f"id{i}" for i in range(100)])
    sides = sd.holdout_split(df, "customer_id", 30, "holdout")
    counts = {r.side: r["count"] for r in sides.groupBy("side").count().collect()}
    assert counts == {"holdout": 30, "pool": 70}
    assert sides.select("customer_id").distinct().count() == 100
