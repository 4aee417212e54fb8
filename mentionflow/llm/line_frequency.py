"""Quality rules: figures of each text, and removal of lines that many documents of a host repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\f\r"
#: A line is boilerplate in a host once more than this many documents of the host have it ...
LINE_DOCUMENTS = 20
#: ... and a document that keeps less than this share of its word characters is depleted.
LEAST_KEPT = 0.5


def with_value(value: Column, body) -> Column:
    """`body` applied to a value that is computed only once, although `body` uses it often."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Stretches of characters other than ASCII white space, in order."""
    return F.filter(F.split(text, "[ \\t-\\r]+"), lambda word: word != "")


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a window of three consecutive words which occurs at least twice in the text.

    Windows are sorted by hash, so that equal ones are neighbours; the sum then counts each word
    of the windows found again only once.
    """

    def count_again(keys: Column) -> Column:
        ordered = F.array_sort(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))

        def positions(windows: Column) -> Column:
            def again(window: Column, at: Column) -> Column:
                before = (at > 0) & (F.get(windows, at - 1)["key"] == window["key"])
                return before | F.coalesce(F.get(windows, at + 1)["key"] == window["key"], F.lit(False))

            return F.array_sort(F.transform(F.filter(windows, again), lambda window: window["at"]))

        def covered(starts: Column) -> Column:
            return F.aggregate(
                starts,
                F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
                lambda so_far, at: F.struct(
                    (so_far["words"] + F.least(F.lit(3), at - so_far["last"])).alias("words"), at.alias("last")
                ),
                lambda total: total["words"],
            )

        return with_value(with_value(ordered, positions), covered)

    def windows(parts: Column) -> Column:
        return F.transform(
            F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 2, F.lit(0))),
            lambda word, at: F.xxhash64(word, F.get(parts, at + 1), F.get(parts, at + 2)),
        )

    counted = with_value(
        with_value(words, windows),
        lambda keys: F.when(F.size(F.array_distinct(keys)) < F.size(keys), count_again(keys)).otherwise(0),
    )
    return counted.cast("long")


def text_figures(docs: DataFrame, *keep: str) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) of whole texts.

    `keep` names further columns to carry along. A null text has no words. `n_dup_lines` counts lines
    with a word that equal an earlier line.
    Texts of under 50 words, or of which over half the words lie in repeated windows, fail.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    figures = docs.select(
        "doc_id", *keep,
        with_value(words_of(text), lambda words: F.struct(F.size(words).cast("long").alias("n_words"), repeated_window_words(words).alias("n_repeat_words"))).alias("words"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        with_value(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
    )
    return figures.select(
        "doc_id", "words.n_words", "word_chars", "n_symbols", "n_dup_lines", "words.n_repeat_words",
        ((F.col("words.n_words") < 50) | (100 * F.col("words.n_repeat_words") > 50 * F.col("words.n_words"))).alias("base_failed"),
        *keep,
    )


def with_version(docs: DataFrame) -> DataFrame:
    """(doc_id, text, source, version): `version` tells apart different texts and sources under one id."""
    return docs.select("doc_id", "text", "source", F.xxhash64(F.struct("text", "source"), F.col("text").isNull()).alias("version"))


def marked_lines(docs: DataFrame, most_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """(doc_id, version, at, line, chars, frequent): every line of all texts, and whether its host repeats it too often.

    That is so if more than `most_documents` distinct documents of the host have the line, compared without
    case and white space. A host is the `source` of a document; null is a host of its own. Lines without a
    word are never frequent. `chars` counts word characters.
    """
    lines = docs.select("doc_id", "source", "version", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("at", "line"))
    lines = lines.withColumn("plain", F.translate("line", BLANKS, ""))
    host_line = F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull(), F.lower("plain"))
    # Lines without a word get keys of their own, so that they don't all meet in one task.
    key = F.when(F.col("plain") != "", host_line).otherwise(F.xxhash64("doc_id", "version", "at"))
    lines = lines.select("doc_id", "version", "at", "line", F.length("plain").alias("chars"), key.alias("key"))
    frequent = (
        lines.where("chars > 0").groupBy("key", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("key").count().where(F.col("count") > most_documents).select("key", F.lit(True).alias("found"))
    )
    return lines.join(frequent, "key", "left").select(
        "doc_id", "version", "at", "line", "chars", ((F.col("chars") > 0) & F.col("found").isNotNull()).alias("frequent")
    )


def remove_frequent_lines(docs: DataFrame, most_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """(doc_id, text): all texts without the lines that their host repeats too often.

    A null text becomes empty, and so does one of which no line is left. Rows that are equal in id, text and source become one.
    """
    left = F.collect_set(F.when(~F.col("frequent"), F.struct("at", "line")))
    texts = marked_lines(with_version(docs), most_documents).groupBy("doc_id", "version").agg(F.array_sort(left).alias("left"))
    return texts.select("doc_id", F.array_join("left.line", "\n").alias("text"))


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Figures of every document and whether it is kept.

    Kept are documents that pass the figures' own rule and still have at least half of their word
    characters once the lines that their host repeats too often are removed. Takes doc_id, text and source.
    """
    docs = with_version(docs)
    left = F.sum(F.when(~F.col("frequent"), F.col("chars")).otherwise(0))
    enough = marked_lines(docs).groupBy("doc_id", "version").agg((left >= LEAST_KEPT * F.sum("chars")).alias("enough"))
    return (
        text_figures(docs, "version").join(enough, ["doc_id", "version"], "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce("enough", F.lit(True)))
        .drop("version", "enough")
    )


def filter_by_line_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Text figures and the verdict of the quality rules for all documents."""
    return apply_quality_rules(read_table(spark, base, "documents"))
