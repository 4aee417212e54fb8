"""Token counts, packing and the token ids behind them."""

import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from mentionflow.llm.encoding import default_tokenizer, encoder
from mentionflow.llm.packing import fullest, pack, packed_digests, token_pieces
from mentionflow.llm.token_counts import context_totals, length_histogram

TEXTS = [None, "", "a", "It's  two\n\n lines ", "é <|endoftext|> ü", "word " * 5000, "same text", "same text"]


def test_ids_equal_those_of_the_json_tokenizer():
    tokenizer = Tokenizer.from_file(default_tokenizer().replace(".tiktoken", ".json"))
    for text in [*TEXTS, " " * 1_000_000, "a<|endoftext|>" + "\t" * 1_000_000 + "b"]:
        assert list(encoder(default_tokenizer())(text)) == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_join_to_the_documents_and_fill_sequences_without_gaps(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, offset int")
    ids = {(r.doc_id, r.piece): bytes(r.ids) for r in token_pieces(docs, default_tokenizer()).collect()}
    rows = packed_digests(docs, default_tokenizer()).collect()
    sequences, texts = defaultdict(list), defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start * 4 == len(texts[r.doc_id]) and r.ids_crc32 == zlib.crc32(ids[r.doc_id, r.piece])
        texts[r.doc_id] += ids[r.doc_id, r.piece]
        sequences[r.sequence_id].append((r.offset, r.length))
    encode = encoder(default_tokenizer())
    assert dict(texts) == {i: encode(t).astype("<u4").tobytes() + bytes(4) for i, t in enumerate(TEXTS * 3)}
    for places in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == list(ends[:-1]) and ends[-1] <= 2048
    assert len(sequences) == -(-sum(r.length for r in rows) // 2048)


def test_fullest_combination_matches_trying_all():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lengths = [int(x) for x in rng.integers(1, 30, 8)]
        counts = {x: lengths.count(x) for x in lengths}
        room = int(rng.integers(1, 80))
        best = max(sum(c) for k in range(9) for c in combinations(lengths, k) if sum(c) <= room)
        found = fullest(counts, room)
        assert sum(x * n for x, n in found.items()) == best and all(n <= counts[x] for x, n in found.items())


def test_pack_takes_an_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, _first int, piece int, length long, _place string"
    assert pack(spark.createDataFrame([], schema)).count() == 0
    packed = pack(spark.createDataFrame([(1, 7, 0, 1024, None)] * 4, schema))
    assert packed.columns == ["doc_id", "_first", "piece", "length", "_place", "sequence_id", "offset"] and packed.first()._first == 7
    assert sorted((r.sequence_id, r.offset) for r in packed.collect()) == [(0, 0), (0, 1024), (1, 0), (1, 1024)]


def test_context_totals_match_direct_sums(spark):
    lengths = [0, 3, 3, 10, 1500, 1500, 4000]
    rows = context_totals(length_histogram(spark.createDataFrame([(n,) for n in lengths], "tokens long"))).collect()
    assert {r.tokens: (r.documents, r.documents_longer, r.total_tokens, r.kept_tokens) for r in rows} == {
        k: (lengths.count(k), sum(n > k for n in lengths), sum(lengths), sum(min(n, k) for n in lengths)) for k in lengths
    }
    assert context_totals(length_histogram(spark.createDataFrame([], "tokens long"))).count() == 0
