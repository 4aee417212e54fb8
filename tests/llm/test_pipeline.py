"""Stages of the corpus pipeline on odd rows. All texts are made up for the test."""

from itertools import groupby

import pytest
from tokenizers import Tokenizer

from mentionflow.llm.encoding import default_tokenizer

pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, source string, n long, row string"
TEXT = " ".join(f"word{k}" for k in range(60))


def test_repeated_delivery_stays_once_through_two_stages(spark):
    rows = [(1, TEXT, "a", 1, "x"), (1, TEXT, "a", 1, "x"), (2, "something else " * 3, None, 2, None), (3, None, "b", 3, "y"), (4, "", "b", 4, "y"), (5, TEXT + " more", "b", 5, "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = pipeline.keep_one_copy(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4]
    left = {r.doc_id: r.text for r in pipeline.cut_repeated_text(spark, kept, "").collect()}
    assert left[1] == TEXT and left[2] == rows[2][1]
    assert pipeline.keep_one_copy(spark, docs.limit(0), "").count() == 0


def test_packed_sequences_hold_the_tokens_of_all_texts(spark):
    texts = [TEXT, None, "", "é ü", "long " * 3000, TEXT]
    docs = spark.createDataFrame([(i, text, "a", i, "x") for i, text in enumerate(texts)], SCHEMA)
    rows = pipeline.pack_sequences(spark, docs, "").collect()
    sequences = {k: b"".join(bytes(r.ids) for r in part) for k, part in groupby(rows, lambda r: r.sequence_id)}
    assert len(sequences) == len({r.sequence_id for r in rows}) and max(map(len, sequences.values())) <= 4 * 2048
    found = dict.fromkeys(range(len(texts)), b"")
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        found[r.doc_id] += sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]
    tokenizer = Tokenizer.from_file(default_tokenizer().replace(".tiktoken", ".json"))
    for i, text in enumerate(texts):
        ids = memoryview(found[i]).cast("I").tolist()
        assert ids[-1] == 0 and tokenizer.decode(ids[:-1], skip_special_tokens=False) == (text or "")
