"""Spellings of names and the tone of their articles."""

import os
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from mentionflow.plans import names
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tone_matches_its_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same(names.daily_name_tone(spark, base), base, names.DAILY_NAME_TONE_SQL)


def test_forms_of_made_up_spellings():
    same = ["Zo\u00eb Stra\u00dfe", " zoe\u0308\u2003STRASSE\u00a0", "ZO\u00cb\t\n strasse"]
    assert {names.spelling_form(name) for name in same} == {"zo\u00eb strasse"}
    other = ["Zoe", "Zo\u00eb", "Zo.e", "Zoe 1", "Zo\u200be", "a\u001cb", "a b"]
    assert len({names.spelling_form(name) for name in other}) == 7


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_spellings_against_plain_python(spark, folder):
    base = os.path.join(data_root(), folder)
    counts = Counter()
    for row in pq.read_table(f"{base}/gkg_records.parquet", columns=["date", "all_names"]).to_pylist():
        if row["date"] is not None and row["all_names"] is not None:
            counts.update(re.sub(",[0-9]+", "", entry) for entry in row["all_names"].split(";"))
    groups = defaultdict(list)
    for topic, n in counts.items():
        form = unicodedata.normalize("NFC", unicodedata.normalize("NFC", topic).casefold())
        groups[" ".join(re.split(r"[^\S\x1c-\x1f]+", form)).strip(" ")].append((-n, topic))
    want = {(topic, min(group)[1], -n, -sum(n for n, _ in group)) for group in groups.values() for n, topic in group}
    found = names.name_spellings(spark, base).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert any(topic != name for topic, name, _, _ in want)
