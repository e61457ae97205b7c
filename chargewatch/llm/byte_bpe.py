"""Byte-level byte-pair encoding of whole texts, and decoding back to bytes.

A long text is halved until its parts are short. Two encoded neighbours are joined by
encoding a window around their border again. The window grows until both of its ends lie
where a word is followed by white space: no match of the split pattern crosses such a
place and none looks back over it, so all tokens outside the window are final.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.llm.common import per_text, unused
from chargewatch.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
#: Splits a text into the parts that are encoded separately.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The special token; its id follows the last rank.
SPECIAL = "<|endoftext|>"
#: Texts of up to so many characters are encoded at once, unless the caller sets another size.
LEAF = 16_384
#: The size for the encoding of a table, small enough that most texts are put together from parts.
TABLE_LEAF = 512

_SETTLED = re.compile(r"(?<=\S)[ \n]")


class ByteBpe:
    """Encoder and decoder for one rank file.

    The string of the special token is ordinary text, or with ``special`` gives that token's id.
    """

    def __init__(self, folder: str | None = None, leaf: int = LEAF, special: bool = False):
        """``folder`` holds the rank file; by default the one that TOKENIZER_DIR names."""
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.leaf = leaf
        self._special = {SPECIAL: max(ranks.values()) + 1}
        self._allowed = set(self._special) if special else set()
        self._bytes = np.empty(len(ranks) + 1, object)
        for token, rank in [*ranks.items(), (SPECIAL.encode(), self._special[SPECIAL])]:
            self._bytes[rank] = token
        self._sizes = np.array([len(token or b"") for token in self._bytes])
        self._core = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self._special)

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text``."""
        return self._encode(text, 0, len(text)) if text else np.empty(0, np.uint32)

    def _at_once(self, text: str) -> np.ndarray:
        return self._core.encode_to_numpy(text, allowed_special=self._allowed, disallowed_special=())

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf:
            return self._at_once(text[start:end])
        middle = (start + end) // 2
        left, right = self._encode(text, start, middle), self._encode(text, middle, end)
        low, high = self._settled_before(text, start, middle), self._settled_after(text, middle, end)
        keep = len(left) - self._tokens_in(left[::-1], text[low:middle])
        drop = self._tokens_in(right, text[middle:high])
        return np.concatenate([left[:keep], self._at_once(text[low:high]), right[drop:]])

    def _tokens_in(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ``ids`` make up the bytes of ``text``."""
        size = len(text.encode())
        return int(np.searchsorted(np.cumsum(self._sizes[ids[:size]]), size)) + 1 if size else 0

    @staticmethod
    def _settled_before(text: str, start: int, middle: int) -> int:
        width = 64
        while True:
            low = max(start, middle - width)
            places = [m.start() for m in _SETTLED.finditer(text, low + 1, middle)]
            if places or low == start:
                return places[-1] if places else start
            width *= 2

    @staticmethod
    def _settled_after(text: str, middle: int, end: int) -> int:
        place = _SETTLED.search(text, middle + 1, end)
        return place.start() if place else end

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        if len(ids) <= self.leaf:
            return b"".join(self._bytes[ids].tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encoded(docs: DataFrame, text: str = "text", folder: str | None = None) -> DataFrame:
    """``docs`` with the column ``token_ids``: the ids of each whole text, none for null."""
    def ids():
        bpe = ByteBpe(folder, TABLE_LEAF)
        return lambda value: (bpe.encode(value).astype(np.int32),)

    name = unused(docs, "token_ids")
    return docs.withColumn(name, per_text("ids array<int>", ids)(F.col(text))["ids"])


def round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of its tokens, and digests of the ids and of the decoded bytes."""
    def digests():
        bpe = ByteBpe(leaf=TABLE_LEAF)
        numbers = np.array([str(i) for i in range(len(bpe._bytes))], object)

        def one(text: str) -> tuple[int, str, str]:
            ids = bpe.encode(text)
            listed = " ".join(numbers[ids].tolist())
            return len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()

        return one

    docs = read_table(spark, tables_dir, "documents")
    columns = per_text("n_tokens long, ids_sha256 string, decoded_sha256 string", digests)
    return docs.select("doc_id", columns(F.col("text")).alias("r")).select("doc_id", "r.*")
