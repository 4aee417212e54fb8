"""Per-name count histograms folded from a changelog of absolute counts.

A changelog row `(seq, name, n)` says that `name` has count `n` as of
position `seq`; `n = 0` removes the name. Repeated rows with one `seq` are
the same update delivered again. Folding keeps, per name, the update with
the largest `seq`, which is associative and commutative, so the result is
independent of batching, arrival order and replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.operators import ranking as R

def board_order():
    """Count descending, then name ascending by code point."""
    return [F.col("n").desc(), F.col("name").asc()]


def latest_updates(changelog: DataFrame, seq: str = "seq") -> DataFrame:
    """(name, n, seq) of each name's latest update, zeros kept as tombstones."""
    last = F.max_by(F.struct(F.col("n"), F.col(seq).alias("seq")), F.col(seq))
    return changelog.groupBy("name").agg(last.alias("_u")).select("name", "_u.n", "_u.seq")


def current_counts(changelog: DataFrame, seq: str = "seq") -> DataFrame:
    """The histogram: (name, n) for every name whose latest count is not 0."""
    return latest_updates(changelog, seq).where(F.col("n") != 0).select("name", "n")


def board(histogram: DataFrame, k: int = 100) -> DataFrame:
    """Exact top-k names by count, ties by name, with 1-based positions."""
    return R.top_k(histogram, k, board_order()).select("name", "n", F.col("pos").cast("int"))


def board_changes(old_board: DataFrame, new_board: DataFrame) -> DataFrame:
    """Upserts turning `old_board` into `new_board`: new or changed names with
    their count, evicted names with 0."""
    o = old_board.select("name", F.col("n").alias("_old"))
    n = new_board.select("name", F.col("n").alias("_new"))
    joined = o.join(n, "name", "full_outer")
    changed = F.col("_old").isNull() | F.col("_new").isNull() | (F.col("_old") != F.col("_new"))
    return joined.where(changed).select("name", F.coalesce("_new", F.lit(0)).cast("bigint").alias("n"))


def merge_snapshot(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change per name into a histogram; a 0 removes the name.

    Returns (name, n, source) with source `snapshot` or `update`.
    """
    s = snapshot.select("name", F.col("n").alias("_s"))
    c = changes.select("name", F.col("n").alias("_c"))
    joined = s.join(c, "name", "full_outer")
    merged = joined.select(
        "name",
        F.when(F.col("_c").isNotNull(), F.col("_c")).otherwise(F.col("_s")).alias("n"),
        F.when(F.col("_c").isNotNull(), F.lit("update")).otherwise(F.lit("snapshot")).alias("source"),
    )
    return merged.where(F.col("n") != 0)


def extremes(histogram: DataFrame) -> DataFrame:
    """One row: the name with the smallest count (ties by name), that count, and the largest count."""
    low = F.min(F.struct("n", "name"))
    return histogram.agg(low.alias("_low"), F.max("n").alias("max_n")).select(
        F.col("_low.name").alias("min_name"), F.col("_low.n").alias("min_n"), "max_n"
    )
