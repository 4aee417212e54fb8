"""Token ids of whole texts by byte-level BPE, from a file of token ranks."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: How texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The rank file of the 50,000-token vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its ids as unsigned 32-bit integers; the worker keeps it from task to task.

    The ids are those of the JSON tokenizer of the same name beside the rank file, which also lists the special
    tokens; their strings in a text become their ids. It encodes the few texts that the faster ranks can't,
    such as those with hundreds of thousands of blanks in a row. A null text has no ids.
    """
    import tiktoken
    from tokenizers import Tokenizer

    complete = os.path.splitext(path)[0] + ".json"
    special = {token.content: number for number, token in Tokenizer.from_file(complete).get_added_tokens_decoder().items()}
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str | None) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:
            return np.array(Tokenizer.from_file(complete).encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def document_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, tokens): how many tokens each document has; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            sizes = [len(encode(x.as_py())) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64())], ["doc_id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, tokens long")
