"""Jobs over the per-name count changelog a rolling counter publishes.

They fold the changelog into the current histogram, rank it into the exact
leaderboard, diff two boards into upsert messages, merge later updates into
a saved snapshot, and encode counts for the count topic or chart clients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.functions import codec as C
from mentionflow.operators import histogram as H
from mentionflow.operators import ranking as R
from mentionflow.operators.replay import replay_bounded_board
from mentionflow.operators.selection import lower_median_distinct
from mentionflow.session import new_work_dir
from mentionflow.sources.tables import read_table


def changelog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "count_changelog")


_LATEST_SQL = """
latest AS (SELECT name, arg_max(n, seq) AS n FROM count_changelog GROUP BY name),
hist AS (SELECT name, n FROM latest WHERE n <> 0)"""


def leaderboard(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """Exact board of the `k` names with the highest current count."""
    return H.board(H.current_counts(changelog(spark, base)), k)


LEADERBOARD_SQL = f"""
WITH {_LATEST_SQL}
SELECT name, n, CAST(pos AS INTEGER) AS pos FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, name) AS pos FROM hist) WHERE pos <= 100
"""


def replace_minimum_board(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The board a bounded buffer of `k` that replaces its minimum ends with, replayed in order.

    Unlike the exact leaderboard, a name that missed the board while it was
    full may hold a higher current count than names that stayed on it; the
    replay shows where the two boards part. For the exact board, use `leaderboard`.
    """
    return replay_bounded_board(spark, changelog(spark, base), k)


def default_cut(log: DataFrame):
    """The lower median of the distinct changelog positions."""
    return lower_median_distinct(log, "seq")


def leaderboard_changes(spark: SparkSession, base: str, cut: int | None = None, k: int = 100) -> DataFrame:
    """Upserts that turn the board as of position `cut` into the final board."""
    log = changelog(spark, base)
    cut = default_cut(log) if cut is None else cut
    old = H.board(H.current_counts(log.where(F.col("seq") <= cut)), k)
    new = H.board(H.current_counts(log), k)
    return H.board_changes(old, new)


_CUT_SQL = """
cut AS (SELECT seq AS cut FROM (SELECT seq, row_number() OVER (ORDER BY seq) AS r, count(*) OVER () AS m
                                 FROM (SELECT DISTINCT seq FROM count_changelog)) WHERE r = (m + 1) // 2)"""

LEADERBOARD_CHANGES_SQL = f"""
WITH {_CUT_SQL},
old_latest AS (SELECT name, arg_max(n, seq) AS n FROM count_changelog, cut WHERE seq <= cut GROUP BY name),
old_board AS (SELECT name, n FROM (SELECT *, row_number() OVER (ORDER BY n DESC, name) AS pos
                                   FROM old_latest WHERE n <> 0) WHERE pos <= 100),
new_latest AS (SELECT name, arg_max(n, seq) AS n FROM count_changelog GROUP BY name),
new_board AS (SELECT name, n FROM (SELECT *, row_number() OVER (ORDER BY n DESC, name) AS pos
                                   FROM new_latest WHERE n <> 0) WHERE pos <= 100)
SELECT coalesce(b.name, a.name) AS name, coalesce(b.n, 0) AS n
FROM old_board a FULL OUTER JOIN new_board b ON a.name = b.name
WHERE a.name IS NULL OR b.name IS NULL OR a.n <> b.n
"""


def snapshot_merge(spark: SparkSession, base: str, cut: int | None = None, out: str | None = None) -> DataFrame:
    """Upsert updates after `cut` into the histogram saved as of `cut`.

    The snapshot and the merged histogram are written as two versions under
    `out` (a fresh folder under the checkpoint root by default); the old one
    stays readable. Returns the merged version as written.
    """
    log = changelog(spark, base)
    cut = default_cut(log) if cut is None else cut
    out = out or new_work_dir(spark, "snapshot_merge")
    snap_path = f"{out}/version={cut}"
    H.current_counts(log.where(F.col("seq") <= cut)).write.mode("overwrite").parquet(snap_path)
    snapshot = spark.read.parquet(snap_path)
    changes = H.latest_updates(log.where(F.col("seq") > cut))
    merged_path = f"{out}/version=latest"
    H.merge_snapshot(snapshot, changes).write.mode("overwrite").parquet(merged_path)
    return spark.read.parquet(merged_path)


SNAPSHOT_MERGE_SQL = f"""
WITH {_CUT_SQL},
snap AS (SELECT name, n FROM (SELECT name, arg_max(n, seq) AS n FROM count_changelog, cut
                              WHERE seq <= cut GROUP BY name) WHERE n <> 0),
ch AS (SELECT name, arg_max(n, seq) AS n FROM count_changelog, cut WHERE seq > cut GROUP BY name)
SELECT coalesce(c.name, s.name) AS name, coalesce(c.n, s.n) AS n,
       CASE WHEN c.name IS NOT NULL THEN 'update' ELSE 'snapshot' END AS source
FROM snap s FULL OUTER JOIN ch c ON s.name = c.name
WHERE coalesce(c.n, s.n) <> 0
"""


def histogram_extremes(spark: SparkSession, base: str) -> DataFrame:
    """The name with the lowest current count, that count, and the highest count."""
    return H.extremes(H.current_counts(changelog(spark, base)))


HISTOGRAM_EXTREMES_SQL = f"""
WITH {_LATEST_SQL}
SELECT (SELECT name FROM hist ORDER BY n, name LIMIT 1) AS min_name,
       (SELECT min(n) FROM hist) AS min_n, (SELECT max(n) FROM hist) AS max_n
"""


def sort_histogram(spark: SparkSession, base: str, by: str = "count", order: str = "desc") -> DataFrame:
    """The current histogram with its position under the chosen sort.

    Positions come from a range-partitioned parallel ranking, so the whole
    histogram never sits in one task.
    """
    if by not in ("count", "name") or order not in ("asc", "desc"):
        raise ValueError("by must be 'count' or 'name', order 'asc' or 'desc'")
    hist = H.current_counts(changelog(spark, base))
    key = F.col("n") if by == "count" else F.col("name")
    keys = [key.desc() if order == "desc" else key.asc()]
    if by == "count":
        keys.append(F.col("name").asc())
    return R.global_positions(hist, keys).select("name", "n", "pos")


SORT_HISTOGRAM_SQL = f"""
WITH {_LATEST_SQL}
SELECT name, n, CAST(row_number() OVER (ORDER BY n DESC, name) AS INTEGER) AS pos FROM hist
"""


def per_second_latest(log: DataFrame, ts: str = "ts") -> DataFrame:
    """Each name's last update within every whole UTC second."""
    second = F.date_trunc("second", F.col(ts))
    last = F.max_by(F.struct("n", "seq"), "seq")
    return log.groupBy(second.alias("second_start"), "name").agg(last.alias("_u")).select(
        "second_start", "name", "_u.n", "_u.seq"
    )


def coalesce_updates_batch(spark: SparkSession, base: str) -> DataFrame:
    return per_second_latest(changelog(spark, base))


COALESCE_UPDATES_PER_SECOND_SQL = """
SELECT date_trunc('second', ts AT TIME ZONE 'UTC') AS second_start, name, arg_max(n, seq) AS n, max(seq) AS seq
FROM count_changelog GROUP BY 1, 2
"""


def updates_to_json(spark: SparkSession, base: str) -> DataFrame:
    """One JSON message per second holding that second's coalesced updates, by name."""
    return C.encode_update_messages(per_second_latest(changelog(spark, base)))


def encode_count_values(spark: SparkSession, base: str) -> DataFrame:
    """Count-topic messages: key = UTF-8 name, value = 8-byte big-endian count."""
    log = changelog(spark, base).dropDuplicates(["seq"])
    return log.select("seq", C.utf8_bytes("name").alias("key"), C.long_to_bytes("n").alias("value"))


ENCODE_COUNT_VALUES_SQL = """
SELECT DISTINCT seq, encode(name) AS key,
       unhex(lpad(printf('%X', n), 16, '0')) AS value FROM count_changelog
"""
