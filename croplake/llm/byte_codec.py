"""Texts to byte-level BPE token ids and back, by the tiktoken library and a file of ranks.

The library splits a text by a regular expression and merges the bytes of every match on
its own. Long texts are handed over in parts, cut where no match can go on: between a
character and white space after it. A very long run of white space, on which the library's
expression fails, is cut the way that expression would match it.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 50_000

#: Unicode white space, as \s in SPLIT has it; Python's own \s has four characters more.
_SPACE = "".join(map(chr, [
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_LONG_SPACE = re.compile(f"[{_SPACE}]{{{PART_CHARS},}}")
_WORD_END = re.compile(f"[^{_SPACE}][{_SPACE}]")


def rank_path() -> str:
    """The default rank file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def text_parts(text: str) -> Iterator[tuple[str, bool]]:
    """(part, whether the part is a single match of SPLIT), in order and without gaps."""
    at = 0
    for space in _LONG_SPACE.finditer(text):
        yield from _word_parts(text, at, space.start())
        # The last white space before a word belongs to that word or stands alone.
        at = space.end() - (space.end() < len(text))
        yield text[space.start():at], True
    yield from _word_parts(text, at, len(text))


def _word_parts(text: str, at: int, end: int) -> Iterator[tuple[str, bool]]:
    while end - at > PART_CHARS and (cut := _WORD_END.search(text, at + PART_CHARS - 1, end)):
        yield text[at:cut.start() + 1], False
        at = cut.start() + 1
    if at < end:
        yield text[at:end], False


class Codec:
    """Encodes texts to ids and decodes ids to bytes; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, split: str = SPLIT):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._by_match = tiktoken.Encoding(path, pat_str=split, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding(path, pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        return b"".join((self._whole if single else self._by_match).encode_to_numpy(part, disallowed_special=()).astype("<u4").tobytes()
                        for part, single in text_parts(text))

    def decode(self, ids: bytes) -> bytes:
        values = np.frombuffer(ids, dtype="<u4")
        return b"".join(self._by_match.decode_bytes(values[i:i + PART_CHARS].tolist()) for i in range(0, len(values), PART_CHARS))


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec per Python worker and file."""
    return Codec(path)


def _with_binary(rows: DataFrame, source: str, target: str, convert: Callable[[object], bytes | None]) -> DataFrame:
    keep = [c for c in rows.columns if c != target]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = pa.array([convert(x.as_py()) for x in batch.column(source)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), out], [*keep, target])

    return rows.select(*keep).mapInArrow(run, rows.select(*keep, F.lit(b"").alias(target)).schema)


def encode(docs: DataFrame, text: str = "text", ids: str = "ids", path: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text`` in ``ids``: 4 bytes a token, lowest byte first.

    Names of special tokens in a text are ordinary text. Null and empty texts have no
    tokens. An older column ``ids`` is replaced; rows, repeated or not, stay as they are.
    """
    path = path or rank_path()
    return _with_binary(docs, text, ids, lambda value: codec(path).encode(value or ""))


def decode(rows: DataFrame, ids: str = "ids", decoded: str = "decoded", path: str | None = None) -> DataFrame:
    """``rows`` with the bytes that the token ids in ``ids`` stand for in ``decoded``.

    Bytes, not text: ids cut from a longer row may start or end inside a character. Null
    ids give no bytes; an id that the rank file lacks is an error.
    """
    path = path or rank_path()
    return _with_binary(rows, ids, decoded, lambda value: codec(path).decode(value or b""))
