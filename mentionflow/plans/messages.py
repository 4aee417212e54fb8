"""Jobs over chart update messages: decode, quarantine, total and fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.operators import updates as U
from mentionflow.sources.tables import read_table


# The usable messages of the update topic, stated in DuckDB: `ok` marks a
# payload that can be applied, `objs` holds its objects.
_USABLE_SQL = """
WITH m AS (
  SELECT msg_id, channel, payload, sent_at,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN CAST(payload AS JSON) END AS j
  FROM update_messages),
e AS (
  SELECT msg_id, channel, payload, sent_at, j,
         CASE WHEN json_type(j) = 'ARRAY' THEN CAST(j AS JSON[])
              WHEN json_type(j) = 'OBJECT' THEN [j] END AS objs
  FROM m),
u AS (
  SELECT *,
    CASE
      WHEN channel = 'websocket' THEN objs IS NOT NULL AND list_bool_and(list_transform(objs,
             lambda o: coalesce(json_type(o) = 'OBJECT' AND json_type(o, '$.name') = 'VARCHAR'
                                AND json_type(o, '$.count') IN ('BIGINT', 'UBIGINT')
                                AND try_cast(o ->> '$.count' AS BIGINT) IS NOT NULL, false))) IS NOT false
      WHEN channel = 'test' THEN coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.name') = 'VARCHAR'
                                          AND json_type(j, '$.increment') IN ('BIGINT', 'UBIGINT')
                                          AND try_cast(j ->> '$.increment' AS BIGINT) IS NOT NULL, false)
      ELSE false END AS ok
  FROM e)"""


def messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "update_messages")


def updates_from_json(spark: SparkSession, base: str) -> DataFrame:
    """(msg_id, item, name, count) for every object of every usable websocket payload."""
    return U.count_objects(messages(spark, base)).select("msg_id", "item", "name", "count")


UPDATES_FROM_JSON_SQL = _USABLE_SQL + """
SELECT msg_id, CAST(i - 1 AS INTEGER) AS item, objs[i] ->> '$.name' AS name,
       CAST(objs[i] ->> '$.count' AS BIGINT) AS count
FROM (SELECT *, unnest(generate_series(1, len(objs))) AS i FROM u WHERE channel = 'websocket' AND ok)
"""


def invalid_update_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages that cannot be applied, with the reason."""
    tagged = U.rejection_reason(messages(spark, base))
    return tagged.where(F.col("reason").isNotNull()).select("msg_id", "channel", "payload", "reason")


INVALID_UPDATE_MESSAGES_SQL = _USABLE_SQL + """
SELECT msg_id, channel, payload,
       CASE WHEN payload IS NULL THEN 'null' WHEN j IS NULL THEN 'not_json' ELSE 'bad_shape' END AS reason
FROM u WHERE NOT ok
"""


def write_quarantine(spark: SparkSession, base: str, path: str) -> None:
    """Write rejected messages to a quarantine table at `path`."""
    invalid_update_messages(spark, base).write.mode("overwrite").parquet(path)


def apply_increments(spark: SparkSession, base: str) -> DataFrame:
    """Total of the relative test increments per name, and how many messages."""
    inc = U.increments(messages(spark, base))
    return inc.groupBy("name").agg(
        F.sum("increment").cast("bigint").alias("total"), F.count(F.lit(1)).alias("messages")
    )


APPLY_INCREMENTS_SQL = _USABLE_SQL + """
SELECT j ->> '$.name' AS name, sum(CAST(j ->> '$.increment' AS BIGINT)) AS total, count(*) AS messages
FROM u WHERE channel = 'test' AND ok GROUP BY 1
"""


def chart_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Final bar-chart state after all messages: counts set, increments add, zero removes."""
    return U.fold_chart_state(messages(spark, base))


# Each absolute count starts a new run of a name's updates; the final value is
# the sum over the name's last run (its count plus the increments after it).
CHART_HISTOGRAM_SQL = _USABLE_SQL + """,
ev AS (
  SELECT objs[i] ->> '$.name' AS name, sent_at, msg_id, i - 1 AS item, 1 AS is_set,
         CAST(objs[i] ->> '$.count' AS BIGINT) AS v
  FROM (SELECT *, unnest(generate_series(1, len(objs))) AS i FROM u WHERE channel = 'websocket' AND ok)
  UNION ALL
  SELECT j ->> '$.name', sent_at, msg_id, 0, 0, CAST(j ->> '$.increment' AS BIGINT)
  FROM u WHERE channel = 'test' AND ok),
runs AS (
  SELECT name, v, sum(is_set) OVER (PARTITION BY name ORDER BY sent_at NULLS FIRST, msg_id, item
                                    ROWS UNBOUNDED PRECEDING) AS run
  FROM ev),
per_run AS (SELECT name, run, sum(v) AS n, max(run) OVER (PARTITION BY name) AS last FROM runs GROUP BY name, run)
SELECT name, n FROM per_run WHERE run = last AND n <> 0
"""
