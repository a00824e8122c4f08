"""Event jobs against DuckDB reference SQL over the raw tables."""

import duckdb
import numpy as np

from audience_engine.plans import events
from audience_engine.sources import tables


def test_event_rfm_matches_sql(spark, sf01):
    con = duckdb.connect()
    con.execute("CREATE VIEW activity_events AS SELECT * FROM "
                f"read_parquet('{tables.table_path(sf01, 'activity_events')}')")
    want = con.execute(events.EVENT_RFM_SQL).df()
    got = events.event_rfm(spark, sf01).toPandas()
    key = ["client_id", "event_type"]
    merged = got.merge(want, on=key, how="outer", suffixes=("_g", "_w"), indicator=True)
    assert (merged["_merge"] == "both").all()
    for c in ("recency_days", "frequency"):
        assert (merged[c + "_g"] == merged[c + "_w"]).all()
    for c in ("amount_sum", "amount_mean"):
        g, w = merged[c + "_g"].astype(float), merged[c + "_w"].astype(float)
        assert (g.isna() == w.isna()).all()
        assert np.allclose(g.fillna(0), w.fillna(0), rtol=1e-9, atol=1e-6)
