"""Byte-level BPE: texts to token ids and back, by the tokenizers library over Arrow batches.

A byte-level vocabulary spells each of the 256 bytes as one printable character. Encoding
maps a text's bytes to those characters and merges them; decoding joins the tokens'
characters and maps them back, so tokens that hold part of a character are handled exactly.
"""

from __future__ import annotations

import base64
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptide.llm.arrow import in_runs
from shoptide.llm.tables import documents

# How a text is split before merging; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Characters encoded at once. A longer text is cut where the split pattern always splits:
# before a white space that follows something else.
_CHARS = 1 << 18
# Words that an encoder remembers, to within one run of texts.
_KNOWN = 100_000
_CUT = re.compile(r"(?<=\S)(?=\s)")


def byte_characters() -> list[str]:
    """The character that spells each byte: itself if printable, else one from U+0100 on."""
    spare = itertools.count(256)
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: base64 of the token's bytes, then its rank and id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_definition(ranks: dict[bytes, int]) -> str:
    """The tokenizers library's JSON for a rank vocabulary, to encode texts split already.

    Ranks merge any two neighbours that together form a token, lowest rank first, so every
    way to cut a token into two tokens is a merge.
    """
    chars = byte_characters()
    spelled = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = [
        [spelled[token[:cut]], spelled[token[cut:]]]
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    model = {
        "type": "BPE",
        "dropout": None,
        "unk_token": None,
        "continuing_subword_prefix": None,
        "end_of_word_suffix": None,
        "fuse_unk": False,
        "byte_fallback": False,
        "ignore_merges": True,
        "vocab": {spelled[token]: rank for token, rank in ranks.items()},
        "merges": merges,
    }
    return json.dumps({"version": "1.0", "added_tokens": [], "model": model})


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[str], list[int], list[int]]]:
    """Runs of bounded length: the pieces, each one's text and its first character there."""
    parts, rows, starts, size = [], [], [], 0
    for row, text in enumerate(texts):
        text, start = text or "", 0
        while start < len(text):
            end = len(text)
            if end - start > _CHARS and (cut := _CUT.search(text, start + _CHARS)):
                end = cut.start()
            if parts and size + end - start > _CHARS:
                yield parts, rows, starts
                parts, rows, starts, size = [], [], [], 0
            parts.append(text[start:end])
            rows.append(row)
            starts.append(start)
            size += end - start
            start = end
    if parts:
        yield parts, rows, starts


class Encoder:
    """Encodes texts; words met before are looked up, which most words of a text are.

    `offsets` adds each token's first character and end to its id.
    """

    def __init__(self, definition: str, offsets: bool = False):
        self.model = Tokenizer.from_str(definition).model
        self.spelling = dict(enumerate(byte_characters()))
        self.offsets = offsets
        self.width = 3 if offsets else 1
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def spell(self, word: bytes) -> str:
        return word.decode("latin-1").translate(self.spelling)

    def word(self, word: str) -> bytes:
        """The rows of one word's tokens."""
        tokens = self.model.tokenize(self.spell(word.encode()))
        rows = np.array([token.id for token in tokens], dtype=np.int32)
        if self.offsets:
            ends = np.cumsum([len(token.value) for token in tokens])
            char = np.repeat(np.arange(len(word)), [len(c.encode()) for c in word])  # of each byte
            rows = np.stack([rows, char[np.append(0, ends[:-1])], char[ends - 1] + 1], axis=1).astype(np.int32)
        return rows.tobytes()

    def tokens(self, parts: list[str]) -> list[np.ndarray]:
        """One row per token of each part."""
        split = [self.split(part) for part in parts]
        if len(self.known) > _KNOWN:
            self.known.clear()
        for word in set().union(*split).difference(self.known):
            self.known[word] = self.word(word)
        out = []
        for words in split:
            found = [self.known[word] for word in words]
            rows = np.frombuffer(b"".join(found), dtype=np.int32).reshape(-1, self.width)
            if self.width == 3:
                starts = np.cumsum([0, *map(len, words[:-1])], dtype=np.int32)
                rows = rows.copy()
                rows[:, 1:] += np.repeat(starts, [len(f) // 12 for f in found])[:, None]
            out.append(rows)
        return out


def encode_texts(texts: list[str | None], encoder: Encoder) -> list[np.ndarray]:
    """One row per token of each text: its id, and with offsets its first character and end.

    Tokens that share a split character all cover that character.
    """
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for parts, rows, starts in _pieces(texts):
        for row, start, tokens in zip(rows, starts, encoder.tokens(parts), strict=True):
            found[row].append(tokens + np.array([0, start, start], dtype=np.int32) if encoder.offsets and start else tokens)
    none = np.zeros((0, encoder.width), dtype=np.int32)
    return [np.concatenate(parts) if parts else none for parts in found]


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*arrays, np.zeros(0, dtype=np.int32)])))


def token_ids(text: Column, ranks: dict[bytes, int], spark: SparkSession) -> Column:
    """The token ids of a whole text; a null or empty text has none."""
    shared = spark.sparkContext.broadcast(tokenizer_definition(ranks))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for texts in in_runs(batches):
            yield _lists([tokens[:, 0] for tokens in encode_texts(texts.to_pylist(), encoder)])

    return encode(text)


def token_offsets(text: Column, ranks: dict[bytes, int], spark: SparkSession) -> Column:
    """Ids with the first character and the end (exclusive) of every token in the text."""
    shared = spark.sparkContext.broadcast(tokenizer_definition(ranks))

    @F.arrow_udf("struct<ids:array<int>,starts:array<int>,ends:array<int>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value, offsets=True)
        for texts in in_runs(batches):
            found = encode_texts(texts.to_pylist(), encoder)
            columns = [_lists([tokens[:, i] for tokens in found]) for i in range(3)]
            yield pa.StructArray.from_arrays(columns, names=["ids", "starts", "ends"])

    return encode(text)


def token_bytes(ids: Column, ranks: dict[bytes, int], spark: SparkSession) -> Column:
    """The bytes that a list of token ids stands for; cast them to string for the text.

    A null list gives null, an unknown id an error.
    """
    chars = byte_characters()
    shared = spark.sparkContext.broadcast({rank: "".join(chars[b] for b in token) for token, rank in ranks.items()})

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        byte_of = {char: byte for byte, char in enumerate(byte_characters())}
        table = {rank: bytes(byte_of[char] for char in token) for rank, token in shared.value.items()}
        for lists in in_runs(batches):
            offsets = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()]).tolist()
            tokens = [table[i] for i in lists.flatten().to_pylist()]
            rows = [b"".join(tokens[a:b]) for a, b in itertools.pairwise(offsets)]
            yield pa.array(rows, pa.binary(), mask=np.asarray(lists.is_null()))

    return decode(ids)


def encode_documents(spark: SparkSession, base: str, ranks_path: str | None = None) -> DataFrame:
    """Token ids of every document, decoded again: counts and digests of both.

    `ranks_path` defaults to the multilingual rank file in the folder TOKENIZER_DIR. One row
    per row of `documents`.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    coded = documents(spark, base).select("doc_id", token_ids(F.col("text"), ranks, spark).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(token_bytes(F.col("ids"), ranks, spark), 256).alias("decoded_sha256"),
    )
