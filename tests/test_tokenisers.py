"""The four tokenisers on the dirty name lists they disagree on."""

import pytest
from pyspark.sql import functions as F

from mentionflow.functions import names as N

# name list -> topics under dataset, rdd, rank and stream tokenisers
CASES = [
    ("Ada,10;Rio,25;Ada,90", ["Ada", "Rio", "Ada"], ["Ada", "Rio", "Ada"], ["Ada", "Rio", "Ada"], ["Ada", "Rio", "Ada"]),
    ("Rio,5;", ["Rio", ""], ["Rio"], ["Rio", ""], ["Rio"]),
    ("Rio,5;;Oslo,9", ["Rio", "", "Oslo"], ["Rio", "", "Oslo"], ["Rio", "", "Oslo"], ["Rio", "Oslo"]),
    ("Paris, Texas,10", ["Paris, Texas"], ["Paris"], ["Paris Texas"], ["Paris, Texas"]),
    ("Top 1,000 Club,7", ["Top 1 Club"], ["Top 1"], ["Top  Club"], ["Top 1", " Club"]),
    ("G20,3", ["G20"], ["G20"], ["G"], ["G20"]),
    ("Rio;Oslo,5", ["Rio", "Oslo"], ["Rio", "Oslo"], ["Rio", "Oslo"], ["Rio;Oslo"]),
    ("Type ParentCategory,1", ["Type ParentCategory"], [], [], ["Type ParentCategory"]),
    ("Big Type ParentCategory,1", ["Big Type ParentCategory"], [], ["Big Type ParentCategory"], ["Big Type ParentCategory"]),
    (",5", [""], [""], [""], []),
    (";", ["", ""], [], ["", ""], [";"]),
    ("", [""], [""], [""], []),
    ("a;;b;;", ["a", "", "b", "", ""], ["a", "", "b"], ["a", "", "b", "", ""], ["a;;b;;"]),
]


@pytest.mark.parametrize("names,dataset,rdd,rank,stream", CASES)
def test_dialects(spark, names, dataset, rdd, rank, stream):
    df = spark.createDataFrame([(names,)], "n string")
    row = df.select(*[N.topics("n", d).alias(d) for d in N.DIALECTS]).first()
    assert row["dataset"] == dataset
    assert row["rdd"] == rdd
    assert row["rank"] == rank
    assert row["stream"] == stream


def test_dialects_agree_on_clean_lists(spark):
    df = spark.createDataFrame([("Ada Lake,10;Rio,25;Oslo,40",)], "n string")
    row = df.select(*[N.topics("n", d).alias(d) for d in N.DIALECTS]).first()
    assert len({tuple(row[d]) for d in N.DIALECTS}) == 1


def test_unicode_forms_stay_distinct(spark):
    composed, decomposed = "Zoë,1", "Zoë,2"
    df = spark.createDataFrame([(composed + ";" + decomposed,)], "n string")
    assert df.select(F.array_distinct(N.record_topics("n"))).first()[0] == ["Zoë", "Zoë"]
