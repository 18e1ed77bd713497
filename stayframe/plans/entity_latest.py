"""The latest-value pivot on a generic entity/event pair of tables: every
customer with the latest value of each event type, 0 when absent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.operators.latest import latest_value_pivot
from stayframe.sources.tables import read_table

EVENT_TYPES = (("click", "v_click"), ("error", "v_error"), ("purchase", "v_purchase"), ("signup", "v_signup"), ("view", "v_view"))


def latest_event_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer row: latest value per event type, or 0."""
    customers = read_table(spark, data_dir, "customer").select("c_custkey")
    events = read_table(spark, data_dir, "events").select("event_id", "ts", "user_id", "event_type", "value")
    wide = latest_value_pivot(events, "user_id", "event_type", EVENT_TYPES, "ts", "event_id", "value")
    joined = customers.join(wide, customers.c_custkey == wide.user_id, "left")
    return joined.select(
        "c_custkey", *[F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) for _, n in EVENT_TYPES]
    )


# Oracle SQL (DuckDB): latest event per (user, type) by row_number.
LATEST_EVENT_PIVOT_SQL = """
WITH l AS (
  SELECT user_id, event_type, value,
         row_number() OVER (PARTITION BY user_id, event_type ORDER BY ts IS NULL, ts DESC, event_id) AS rn
  FROM events WHERE user_id IS NOT NULL)
SELECT c.c_custkey,
  COALESCE(max(CASE WHEN l.event_type = 'click' THEN l.value END), 0) AS v_click,
  COALESCE(max(CASE WHEN l.event_type = 'error' THEN l.value END), 0) AS v_error,
  COALESCE(max(CASE WHEN l.event_type = 'purchase' THEN l.value END), 0) AS v_purchase,
  COALESCE(max(CASE WHEN l.event_type = 'signup' THEN l.value END), 0) AS v_signup,
  COALESCE(max(CASE WHEN l.event_type = 'view' THEN l.value END), 0) AS v_view
FROM customer c LEFT JOIN (SELECT * FROM l WHERE rn = 1) l ON l.user_id = c.c_custkey
GROUP BY c.c_custkey
"""
