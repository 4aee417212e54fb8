"""Chart update messages against a strict-JSON statement of the rules."""

import json
import os

import pandas as pd

from mentionflow.plans import messages
from tests.conftest import data_root

INT64 = (-(2**63), 2**63 - 1)


def _strict(payload):
    def reject(token):
        raise ValueError(token)

    try:
        return True, json.loads(payload, parse_constant=reject)
    except (ValueError, TypeError):
        return False, None


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1]


def _count_objects(v):
    objs = v if isinstance(v, list) else [v] if isinstance(v, dict) else None
    if objs is None or not all(
        isinstance(o, dict) and isinstance(o.get("name"), str) and _is_int(o.get("count")) for o in objs
    ):
        return None
    return objs


def _increment(v):
    if isinstance(v, dict) and isinstance(v.get("name"), str) and _is_int(v.get("increment")):
        return v
    return None


def _load(base):
    return pd.read_parquet(os.path.join(base, "update_messages.parquet")).sort_values(["sent_at", "msg_id"])


def _decode_ints_exactly(payload):
    # json.loads would accept 5.0 as a float; integers must be written without fraction or exponent.
    return json.loads(payload, parse_float=lambda s: ("float", s), parse_constant=lambda s: ("const", s))


def test_decode_and_quarantine(spark):
    base = os.path.join(data_root(), "odd")
    msgs = _load(base)
    want_rows, want_bad = set(), {}
    for mid, channel, payload in zip(msgs.msg_id, msgs.channel, msgs.payload):
        if payload is None:
            want_bad[mid] = "null"
            continue
        ok, _ = _strict(payload)
        if not ok:
            want_bad[mid] = "not_json"
            continue
        v = _decode_ints_exactly(payload)
        if channel == "websocket" and _count_objects(v) is not None:
            for i, o in enumerate(_count_objects(v)):
                want_rows.add((mid, i, o["name"], o["count"]))
        elif channel == "test" and _increment(v) is not None:
            pass
        else:
            want_bad[mid] = "bad_shape"
    got_rows = {(r.msg_id, r.item, r.name, r["count"]) for r in messages.updates_from_json(spark, base).collect()}
    got_bad = {r.msg_id: r.reason for r in messages.invalid_update_messages(spark, base).collect()}
    assert got_rows == want_rows
    assert got_bad == want_bad


def test_chart_fold_and_increments(spark):
    base = os.path.join(data_root(), "odd")
    msgs = _load(base)
    state, totals = {}, {}
    for channel, payload in zip(msgs.channel, msgs.payload):
        if payload is None or not _strict(payload)[0]:
            continue
        v = _decode_ints_exactly(payload)
        if channel == "websocket" and _count_objects(v) is not None:
            for o in _count_objects(v):
                state[o["name"]] = o["count"]
        elif channel == "test" and _increment(v) is not None:
            state[v["name"]] = state.get(v["name"], 0) + v["increment"]
            t = totals.setdefault(v["name"], [0, 0])
            t[0] += v["increment"]
            t[1] += 1
        state = {k: x for k, x in state.items() if x != 0}
    got = {r.name: r.n for r in messages.chart_histogram(spark, base).collect()}
    assert got == state
    inc = {r.name: [r.total, r.messages] for r in messages.apply_increments(spark, base).collect()}
    assert inc == totals


def test_json_strings_of_line_separators(spark):
    from mentionflow.functions.codec import update_object

    names = ["a\u0085b", "x\u2028y", 'q"\\', ""]
    rows = spark.createDataFrame([(n, 1) for n in names], "name string, n long").select(update_object("name", "n").alias("o")).collect()
    assert [json.loads(r.o) for r in rows] == [{"name": n, "count": 1} for n in names]


def test_text_after_a_json_value_is_not_json(spark):
    from mentionflow.operators.updates import rejection_reason

    good = '{"name":"a","count":1}'
    rows = [(good, None), (good + " trailing", "not_json"), (good + "," + good, "not_json"), (f" [{good}] ", None), ("[]", None), ("", "not_json"),
            (good + ',"x"] junk', "not_json"), ('{"name":"b","name":"a","count":1}', None), (None, "null")]
    found = rejection_reason(spark.createDataFrame([(p, "websocket") for p, _ in rows], "payload string, channel string")).collect()
    assert [r.reason for r in found] == [reason for _, reason in rows]


def test_moments_are_utc_in_any_zone(spark, monkeypatch):
    import datetime as dt
    import time

    from pyspark.sql import functions as F

    from mentionflow.functions.times import utc_moment

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert spark.range(1).select(F.unix_micros(utc_moment(dt.datetime(1970, 1, 2)))).first()[0] == 86_400_000_000
    finally:
        monkeypatch.undo()
        time.tzset()
