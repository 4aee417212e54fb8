"""Jobs about names themselves: their spellings, and the tone of the articles that mention them."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mentionflow.functions import names as N
from mentionflow.operators import mentions as M
from mentionflow.operators import ranking as R
from mentionflow.plans.daily import records

#: Characters with the Unicode property White_Space.
WHITE_SPACE = "\u0009-\u000d\u0020\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def spelling_form(name: str) -> str:
    """What all spellings of a name have in common: composed characters, folded case, single spaces."""
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).casefold())
    return re.sub(f"[{WHITE_SPACE}]+", " ", folded).strip(" ")


@F.pandas_udf(StringType())
def _forms(names: pd.Series) -> pd.Series:
    return names.map(spelling_form)


def name_spellings(spark: SparkSession, base: str) -> DataFrame:
    """Each topic with the usual spelling of its name and how often all spellings are mentioned.

    Spellings differ only in case, white space or Unicode form. The usual one is mentioned most; on a tie it is
    the first in the order of code points. Mentions are counted first, so forms are built once per topic.
    """
    counts = R.count_by(M.record_mentions(records(spark, base)), ["topic"]).withColumn("_form", _forms("topic"))
    same = Window.partitionBy("_form")
    usual = F.min(F.struct(-F.col("n"), "topic")).over(same)["topic"]
    return counts.select("topic", usual.alias("name"), "n", F.sum("n").over(same).alias("name_n"))


#: A decimal number with nothing around it.
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def daily_name_tone(spark: SparkSession, base: str) -> DataFrame:
    """Per day and name, how many articles mention it and their average tone.

    An article's tone is the first number of `v2_tone`; articles without one are left out. Each row counts once
    for a name, however often it repeats it.
    """
    tone = F.substring_index("v2_tone", ",", 1)
    toned = M.usable_records(records(spark, base)).where(tone.rlike(DECIMAL)).select(
        F.to_date("date").alias("day"), F.explode(N.distinct_nonempty_topics("all_names")).alias("topic"), tone.cast("double").alias("tone")
    )
    return toned.groupBy("day", "topic").agg(F.count(F.lit(1)).alias("articles"), F.avg("tone").alias("tone"))


DAILY_NAME_TONE_SQL = """
WITH r AS (SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, split_part(v2_tone, ',', 1) AS tone, all_names
           FROM gkg_records WHERE date IS NOT NULL AND all_names IS NOT NULL),
t AS (SELECT day, CAST(tone AS DOUBLE) AS tone,
             unnest(list_distinct(list_transform(string_split(all_names, ';'), lambda e: regexp_replace(e, ',[0-9]+', '', 'g')))) AS topic
      FROM r WHERE regexp_full_match(tone, '[+-]?[0-9]+(\\.[0-9]+)?'))
SELECT day, topic, count(*) AS articles, avg(tone) AS tone FROM t WHERE topic <> '' GROUP BY day, topic
"""
