import random
import zlib

from pyspark.sql import functions as F

from audience_engine.operators import ordering, seeds

SCORES = "run string, id string, score double"


def scored(n=3000):
    """Invented scores: half of all rows share one, and some rows belong to no run."""
    rng = random.Random(5)
    return [(rng.choice(["a", "a", "a", "b", None]), f"c{k:05d}", 0.5 if k % 2 else round(rng.random(), 3))
            for k in range(n)]


def expected_positions(rows):
    runs = {}
    for run, name, score in rows:
        runs.setdefault(run, []).append((-score, name))
    return {(run, name): k for run, members in runs.items() for k, (_, name) in enumerate(sorted(members), 1)}


def test_sorted_positions_equal_a_sort_of_each_group(spark):
    rows = scored()
    df = spark.createDataFrame(rows, SCORES).repartition(7)
    got = ordering.sorted_positions(df, ["run"], [F.desc("score"), F.asc("id")]).collect()
    assert {(r.run, r.id): r.position for r in got} == expected_positions(rows)
    assert got[0].__fields__ == ["run", "id", "score", "position"]


def test_sorted_positions_of_one_group_and_of_no_rows(spark):
    df = spark.createDataFrame([("r", f"{k:03d}", 1.0) for k in range(200)], SCORES)
    got = ordering.sorted_positions(df, [], [F.desc("score"), F.asc("id")]).collect()
    assert {int(r.id) + 1: r.position for r in got} == {k: k for k in range(1, 201)}
    assert ordering.sorted_positions(df.limit(0), ["run"], [F.asc("id")]).count() == 0


def test_a_score_on_half_the_rows_is_spread_over_several_tasks(spark):
    """The written sort holds the tied rows in several files, one for each task."""
    df = spark.createDataFrame([("r", f"{k:06d}", 0.5 if k % 2 else k / 1e6) for k in range(40_000)], SCORES)
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = ordering.sorted_positions(df, ["run"], [F.desc("score"), F.asc("id")])
        files = [f for f in ranked.inputFiles() if "sorted_rows" in f]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    tied = [spark.read.parquet(f).filter("score = 0.5").count() for f in files]
    assert sum(tied) == 20_000 and max(tied) < 10_000


def test_among_first_equals_a_full_sort(spark):
    rows = [(g, k, zlib.crc32(f"{g}{k}".encode())) for g in "xyz" for k in range(500)]
    quota = {"x": 0, "y": 137, "z": 900}
    want = {(g, k) for g, q in quota.items()
            for _, k in sorted((crc, k) for name, k, crc in rows if name == g)[:q]}
    limits = F.create_map(*[F.lit(v) for pair in quota.items() for v in pair])
    df = spark.createDataFrame(rows, "g string, k long, crc long").repartition(5)
    got = ordering.among_first(df, ["g"], ordering.crc_bucket(F.col("crc")), [F.asc("crc"), F.asc("k")],
                               limits[F.col("g")]).collect()
    assert len(got) == len(rows) and {(r.g, r.k) for r in got if r.first} == want


def test_seeds_are_capped_in_salted_order(spark):
    ids = [f"CIF{k:04d}" for k in range(300)]
    order = sorted(ids, key=lambda i: (zlib.crc32(f"{i}salt".encode()), i))
    table = spark.createDataFrame([(1, i) for i in ids] + [(2, i) for i in ids[:10]], "config_id long, ClientID string")
    quotas = spark.createDataFrame([(1, 60), (2, 500)], "config_id long, quota long")
    kept = seeds.first_salted(table, "ClientID", quotas, "salt").collect()
    assert {r.ClientID for r in kept if r.config_id == 1} == set(order[:60])
    assert {r.ClientID for r in kept if r.config_id == 2} == set(ids[:10])
    sample = seeds.salted_sample(table.filter("config_id = 1"), "ClientID", 25, "salt").collect()
    assert [r.ClientID for r in sorted(sample, key=lambda r: r.position)] == order[:25]
    sides = seeds.holdout_split(table.filter("config_id = 1"), "ClientID", 25, "salt").collect()
    assert {r.ClientID for r in sides if r.side == "holdout"} == set(order[:25]) and len(sides) == 300
