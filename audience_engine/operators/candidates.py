"""Candidate lists: the latest upload per audience and the mapping of uploaded ids to customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.functions.columns import cold_start, trim_whitespace

ROW_KEY = ["process_id", "upload_id", "row_no"]


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """Rows of each audience's latest upload (greatest uploaded_at, ties by upload_id)."""
    per_upload = uploads.groupBy("process_id", "upload_id").agg(
        F.max("uploaded_at").alias("_at"))
    latest = per_upload.groupBy("process_id").agg(
        F.max_by("upload_id", F.struct("_at", "upload_id")).alias("upload_id"))
    rows = uploads.join(latest, ["process_id", "upload_id"], "left_semi")
    return rows.dropDuplicates(["upload_id", "row_no"]).select(
        "process_id", "upload_id", "uploaded_at", "row_no", "raw_id", "id_type")


def _normalised(snapshot: DataFrame) -> DataFrame:
    trimmed = trim_whitespace(F.col("raw_id"))
    junk = F.col("raw_id").isNull() | F.lower(trimmed).isin(list(S.JUNK_IDS))
    return snapshot.select(*ROW_KEY, "id_type", F.upper(trimmed).alias("_key"),
                           junk.alias("missing_id"))


def candidate_matches(snapshot: DataFrame, links: DataFrame, customer_ids: DataFrame,
                      id_col: str = S.ID_COL) -> DataFrame:
    """Per upload row: its id status and the customer it maps to.

    Returns (process_id, upload_id, row_no, missing_id, matches, client_id):
    ``matches`` counts the distinct known customers the row reaches, directly
    (id_type client_id) or through alternate keys (host_cif, device_id); a null
    id_type tries both.  ``client_id`` is set only when exactly one is reached.
    """
    rows = _normalised(snapshot)
    known = customer_ids.select(F.col(id_col).alias("client_id"),
                                F.upper(F.col(id_col)).alias("_ckey"))
    usable = rows.filter(~F.col("missing_id"))
    direct = (usable.filter(F.col("id_type").isNull() | (F.col("id_type") == "client_id"))
              .join(known, F.col("_key") == F.col("_ckey"))
              .select(*ROW_KEY, "client_id"))
    link_rows = links.select(F.upper(trim_whitespace(F.col("link_key"))).alias("_lkey"),
                             F.col("key_type"), F.col("client_id").alias("_linked"))
    via = (usable.filter(F.col("id_type").isNull() | F.col("id_type").isin("host_cif", "device_id"))
           .join(link_rows, (F.col("_key") == F.col("_lkey"))
                 & (F.col("key_type").isNull() | F.col("id_type").isNull()
                    | (F.col("key_type") == F.col("id_type"))))
           .join(known, F.upper(F.col("_linked")) == F.col("_ckey"))
           .select(*ROW_KEY, "client_id"))
    reached = direct.unionByName(via).distinct()
    per_row = reached.groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("matches"),
                                           F.min("client_id").alias("_only"))
    j = rows.join(per_row, ROW_KEY, "left")
    return j.select(*ROW_KEY, "missing_id",
                    F.coalesce(F.col("matches"), F.lit(0)).alias("matches"),
                    F.when(F.col("matches") == 1, F.col("_only")).alias("client_id"))


def resolved(matches: DataFrame) -> DataFrame:
    """(process_id, client_id, upload_rows) for rows mapped to exactly one customer."""
    return (matches.filter(F.col("client_id").isNotNull())
            .groupBy("process_id", "client_id").agg(F.count(F.lit(1)).alias("upload_rows")))


def pool_counts(matches: DataFrame, clean: DataFrame, id_col: str = S.ID_COL) -> DataFrame:
    """Per audience: upload rows by fate, mapped customers, cold starts and eligible ones."""
    rows = matches.groupBy("process_id").agg(
        F.count(F.lit(1)).alias("upload_rows"),
        F.count_if(F.col("missing_id")).alias("missing_ids"),
        F.count_if(~F.col("missing_id") & (F.col("matches") >= 2)).alias("ambiguous_rows"),
        F.count_if(~F.col("missing_id") & (F.col("matches") == 0)).alias("unmapped_rows"))
    flags = clean.select(F.col(id_col).alias("client_id"), cold_start(clean).alias("_cold"))
    custs = resolved(matches).join(flags, "client_id", "left").groupBy("process_id").agg(
        F.count(F.lit(1)).alias("mapped_customers"),
        F.count_if(F.coalesce(F.col("_cold"), F.lit(False))).alias("cold_start_customers"))
    j = rows.join(custs, "process_id", "left")
    mapped = F.coalesce(F.col("mapped_customers"), F.lit(0))
    cold = F.coalesce(F.col("cold_start_customers"), F.lit(0))
    return j.select("process_id", *[F.col(c).cast("long").alias(c) for c in
                                    ("upload_rows", "missing_ids", "ambiguous_rows", "unmapped_rows")],
                    mapped.cast("long").alias("mapped_customers"),
                    cold.cast("long").alias("cold_start_customers"),
                    (mapped - cold).cast("long").alias("eligible"))
