"""Customer-table jobs against DuckDB reference SQL over the raw tables."""

import duckdb
import pandas as pd

from audience_engine.plans import features, profiling, training
from audience_engine.sources import tables


def run_sql(sf_dir, sql):
    con = duckdb.connect()
    con.execute("CREATE VIEW customer_profiles AS SELECT * FROM "
                f"read_parquet('{tables.table_path(sf_dir, 'customer_profiles')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or (isinstance(v, float) and v != v):
        return "null"
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return repr(float(v))
    if isinstance(v, pd.Timestamp):
        return str(v.date()) if v == v.normalize() else str(v)
    return str(v)


def same(got: pd.DataFrame, want: pd.DataFrame):
    cols = list(got.columns)

    def rows(df):
        return sorted(tuple(_norm(v) for v in r) for r in df[cols].astype(object).itertuples(index=False))
    assert rows(got) == rows(want)


def test_target_distribution_matches_sql(spark, sf01):
    same(profiling.target_distribution(spark, sf01).toPandas(),
         run_sql(sf01, profiling.TARGET_DISTRIBUTION_SQL))


def test_cold_start_and_ids_match_sql(spark, sf01):
    same(features.cold_start_filter(spark, sf01).toPandas(), run_sql(sf01, features.COLD_START_SQL))
    same(features.entity_ids(spark, sf01).toPandas(), run_sql(sf01, features.ENTITY_IDS_SQL))


def test_class_weights_match_sql(spark, sf01):
    same(training.class_weights(spark, sf01).toPandas(), run_sql(sf01, training.CLASS_WEIGHTS_SQL))
