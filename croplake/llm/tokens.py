"""Token ids of texts, and how many tokens a corpus has under every context limit."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from croplake.session import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
REMEMBERED = 400_000
REMEMBERED_CHARS = 40

#: A space after white space or at the start: there, tokens can span several words.
_LOOSE_SPACE = re.compile(r"(?<!\S) ")


def tokenizer_path() -> str:
    """The default tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


#: How byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The ids of byte strings in a byte-level tokenizer file.

    The file writes a byte as the Latin-1 character of that code if it is visible, and
    the others in order as the characters from code 256 on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    seen = [b for b in range(256) if 33 <= b <= 126 or 161 <= b and b != 173]
    hidden = [b for b in range(256) if b not in seen]
    byte = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(map(byte.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}


class Encoder:
    """Byte-level BPE ids of texts, as little-endian unsigned 32-bit integers in bytes.

    Tokens of this kind never span a single space between two words, so a text is
    encoded word by word (each with the space before it), and the ids of short words
    are remembered, up to a fixed number. Texts with other spacing are encoded whole.
    The names of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        self._encoding = tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
        self._known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def ids(self, text: str) -> bytes:
        if _LOOSE_SPACE.search(text):
            return self._encode(text)
        first, *words = text.split(" ")
        parts = list(map(self._known.get, words))
        if None in parts:
            for i, part in enumerate(parts):
                if part is None:
                    parts[i] = self._encode(" " + words[i])
                    if len(words[i]) <= REMEMBERED_CHARS:
                        self._known[words[i]] = parts[i]
            if len(self._known) > REMEMBERED:
                self._known.clear()
        return b"".join([self._encode(first), *parts])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker and file."""
    return Encoder(path)


def with_lengths(docs: DataFrame, text: str, path: str | None = None) -> DataFrame:
    """The columns of ``docs`` but ``text``, and n_tokens. A null text has no tokens."""
    path = path or tokenizer_path()
    keep = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(path).ids
        for batch in batches:
            lengths = [len(ids(x.as_py() or "")) // 4 for x in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(lengths, pa.int64())], [*keep, "n_tokens"])

    return docs.select(*keep, text).mapInArrow(run, docs.select(*keep, F.lit(0).cast("long").alias("n_tokens")).schema)


BLOCK = 1024


def context_limits(docs: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """One row per document length that occurs, in tokens; the length stands for a context limit.

    context_tokens: the limit; n_docs: documents of just that length; n_longer:
    documents beyond it, which it would cut; share_within: share of documents it
    holds whole; tokens_within: their tokens; truncated_tokens: tokens of all
    documents, each cut at the limit. So the last row's truncated_tokens is the
    corpus size, and the first row with share_within >= q has the q-quantile. For
    a limit L between two rows, truncated_tokens is that of the row below plus its
    n_longer times the difference. A null text counts as empty; an empty table has no rows.

    Documents are counted per length before anything is sorted. The running sums go
    over blocks of lengths and then over the blocks, so no task gets all lengths.
    """
    lengths = materialize(with_lengths(docs.select(F.col(text).alias("text")), "text", path).groupBy(
        F.col("n_tokens").alias("context_tokens")).agg(F.count(F.lit(1)).alias("n_docs")), "length-counts").withColumn(
        "_block", F.floor(F.col("context_tokens") / BLOCK))
    tokens = F.col("n_docs") * F.col("context_tokens")
    blocks = lengths.groupBy("_block").agg(F.sum("n_docs").alias("_d"), F.sum(tokens).alias("_t"))
    above = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_block", F.coalesce(F.sum("_d").over(above), F.lit(0)).alias("_docs_above"),
                           F.coalesce(F.sum("_t").over(above), F.lit(0)).alias("_tokens_above"))
    total = lengths.agg(F.sum("n_docs").alias("_docs"), F.sum(tokens).alias("_tokens"))
    longer = Window.partitionBy("_block").orderBy(F.desc("context_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = lengths.join(blocks, "_block").withColumns({
        "n_longer": F.col("_docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0)),
        "_tokens_longer": F.col("_tokens_above") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))})
    within = F.col("_tokens") - F.col("_tokens_longer")
    return sums.join(F.broadcast(total)).select(
        "context_tokens", "n_docs", "n_longer", (1 - F.col("n_longer") / F.col("_docs")).alias("share_within"),
        within.alias("tokens_within"), (within + F.col("n_longer") * F.col("context_tokens")).alias("truncated_tokens"))
