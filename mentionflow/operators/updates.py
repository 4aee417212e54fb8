"""Validation and decoding of chart update messages.

Payloads are parsed as strict JSON into Spark's VARIANT type; the variant's
own schema then tells an integer from a decimal or a double, and a string
from any other value, without a Python parser.

- `websocket` payloads: one object or an array of objects, each with a string
  `name` and an integer `count` (absolute; 0 removes the name).
- `test` payloads: one object with a string `name` and an integer `increment`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return _kind(v).startswith("OBJECT")


def _has(e: Column, member: str, kind: str) -> Column:
    return F.coalesce(_kind(F.variant_get(e, f"$.{member}", "variant")) == kind, F.lit(False))


def parsed(messages: DataFrame) -> DataFrame:
    """Adds `_v`, the payload as a variant, or null unless all of it is one JSON value.

    The parser ignores what comes after a whole value. So the payload is read as the first item of an array
    whose second one, its own digest, can't occur in it. Of repeated members of an object, the last counts.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    end = F.md5("payload")
    closed = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(',"'), end, F.lit('"]')))
    items = F.variant_get(closed, "$", "array<variant>")
    whole = (F.size(items) == 2) & (F.try_variant_get(F.get(items, F.lit(1)), "$", "string") == end)
    return messages.withColumn("_v", F.when(whole, F.get(items, F.lit(0))))


def _elements(v: Column) -> Column:
    """The payload's objects: the array's elements, or the lone object."""
    return F.when(_kind(v).startswith("ARRAY"), F.variant_get(v, "$", "array<variant>")).when(
        _is_object(v), F.array(v)
    )


def _valid_count_object(e: Column) -> Column:
    return F.coalesce(_is_object(e), F.lit(False)) & _has(e, "name", "STRING") & _has(e, "count", "BIGINT")


def _valid_increment(v: Column) -> Column:
    return F.coalesce(_is_object(v), F.lit(False)) & _has(v, "name", "STRING") & _has(v, "increment", "BIGINT")


def usable_websocket(v: Column) -> Column:
    elems = _elements(v)
    return elems.isNotNull() & F.forall(elems, _valid_count_object)


def rejection_reason(messages: DataFrame) -> DataFrame:
    """Adds `reason` (null when usable): null, not_json or bad_shape."""
    m = parsed(messages)
    v = F.col("_v")
    shape_ok = (
        F.when(F.col("channel") == "websocket", usable_websocket(v))
        .when(F.col("channel") == "test", _valid_increment(v))
        .otherwise(F.lit(False))
    )
    reason = (
        F.when(F.col("payload").isNull(), "null")
        .when(v.isNull(), "not_json")
        .when(~F.coalesce(shape_ok, F.lit(False)), "bad_shape")
    )
    return m.withColumn("reason", reason).drop("_v")


def count_objects(messages: DataFrame) -> DataFrame:
    """(msg_id, sent_at, item, name, count) per object of each usable websocket payload."""
    m = parsed(messages.where(F.col("channel") == "websocket"))
    ok = m.where(F.coalesce(usable_websocket(F.col("_v")), F.lit(False)))
    items = ok.select("msg_id", "sent_at", F.posexplode(_elements(F.col("_v"))).alias("item", "_e"))
    return items.select(
        "msg_id",
        "sent_at",
        F.col("item").cast("int"),
        F.variant_get("_e", "$.name", "string").alias("name"),
        F.variant_get("_e", "$.count", "bigint").alias("count"),
    )


def increments(messages: DataFrame) -> DataFrame:
    """(msg_id, sent_at, name, increment) of each usable test payload."""
    m = parsed(messages.where(F.col("channel") == "test"))
    ok = m.where(_valid_increment(F.col("_v")))
    return ok.select(
        "msg_id",
        "sent_at",
        F.variant_get("_v", "$.name", "string").alias("name"),
        F.variant_get("_v", "$.increment", "bigint").alias("increment"),
    )


def fold_chart_state(messages: DataFrame) -> DataFrame:
    """Final chart state after applying all messages in (sent_at, msg_id, item) order.

    An absolute count replaces the value and a removal is the same as a value
    of 0, so a name ends at its last absolute count (0 if none) plus the
    increments ordered after it. Both sides are folded per name with
    aggregates; no name's messages are ever sorted in one task.
    """
    sets = count_objects(messages).select(
        "name", F.struct("sent_at", "msg_id", "item").alias("_k"), F.col("count").alias("_v")
    )
    last_set = sets.groupBy("name").agg(F.max_by(F.struct("_k", "_v"), "_k").alias("_s")).select(
        "name", F.col("_s._k").alias("_last"), F.col("_s._v").alias("_base")
    )
    adds = increments(messages).select(
        "name", F.struct("sent_at", "msg_id", F.lit(0).alias("item")).alias("_k"), "increment"
    )
    later = adds.join(last_set, "name", "left").where(F.col("_last").isNull() | (F.col("_k") > F.col("_last")))
    added = later.groupBy("name").agg(F.sum("increment").alias("_add"))
    state = last_set.join(added, "name", "full_outer").select(
        "name", (F.coalesce("_base", F.lit(0)) + F.coalesce("_add", F.lit(0))).cast("bigint").alias("n")
    )
    return state.where(F.col("n") != 0)
