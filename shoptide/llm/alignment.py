"""Align the tokens of two tokenizers, and count which of their tokens stand for each other.

Tokens of neither tokenizer go on over a space that follows something else, so both can take a
text word by word, and tokens of both end where a word does. The same words come again and again:
each is tokenised and aligned once and remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoptide.llm.arrow import in_runs
from shoptide.llm.bpe import SPLIT_PATTERN, byte_characters
from shoptide.llm.tables import documents, written

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# Id pairs whose counts every task knows: the most frequent ones.
COMMON = 1 << 19

# Characters split at once; words and parts of words remembered.
_CHARS = 1 << 20
_KNOWN = 400_000
# Neither vocabulary has tokens that go on over a space after something else.
_WORD = re.compile(r"(?<=\S) ")
_WIDE = re.compile(r"(?:\A|\s) ")

COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


@dataclass(frozen=True)
class Files:
    """A byte-level tokenizer's JSON (A) and a piece model (B), which puts a space first."""

    bytes_json: str
    piece_model: bytes

    @classmethod
    def read(cls, byte_path: str, piece_path: str) -> Files:
        with open(byte_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
            return cls(a.read(), b.read())


class Aligner:
    """Tokenises texts, each behind a space, by both tokenizers and aligns the tokens."""

    def __init__(self, files: Files):
        tokenizer = Tokenizer.from_str(files.bytes_json)
        self.bytes, self.pieces = tokenizer.model, SentencePieceProcessor(model_proto=files.piece_model)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.spelling = "".join(byte_characters())
        byte_of = {char: byte for byte, char in enumerate(self.spelling)}
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self.a = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.a[number] = bytes(byte_of.get(char, 32) for char in token)
        self.b = []
        for number in range(self.pieces.get_piece_size()):
            piece = self.pieces.id_to_piece(number)
            self.b.append(bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(number) else piece.replace("▁", " ").encode())
        self.sizes = [[*map(len, table)] for table in (self.a, self.b)]
        self.names = [*map(str, range(max(len(self.a), len(self.b))))]
        self.parts: dict[str, list[int]] = {}
        self.words: dict[str, tuple[int, int, str, bytes] | None] = {}

    def _part(self, part: str) -> list[int]:
        spelled = part.encode().decode("latin-1").translate(self.spelling)
        self.parts[part] = ids = [token.id for token in self.bytes.tokenize(spelled)]
        return ids

    def _learn(self, words: list[str]) -> None:
        """Align words, each behind a space: how many tokens of A and of B, groups, links. None
        where a tokenizer changes the bytes."""
        known, bytes_a, bytes_b = self.parts, self.a, self.b
        for word, b in zip(words, self.pieces.encode(words, num_threads=1), strict=True):
            b = b or [self.pieces.piece_to_id("▁")]  # an empty text gets no space before it
            a = []
            for part in self.split(" " + word):
                a += known.get(part) or self._part(part)
            data = b" " + word.encode()
            if b"".join([bytes_a[i] for i in a]) == data == b"".join([bytes_b[i] for i in b]):
                groups, links = self.align(a, b)
                self.words[word] = len(a), len(b), groups, links.tobytes()
            else:
                self.words[word] = None

    def align(self, a: Sequence[int], b: Sequence[int]) -> tuple[str, array]:
        """The groups of tokens with the same bytes as text (`a1,a2|b1;a3|b2,b3`) and all their
        links as numbers."""
        (sizes_a, sizes_b), names, width = self.sizes, self.names, len(self.b)
        rest_a, rest_b = iter(a), iter(b)
        groups, links, ahead = [], [], 0  # ahead: bytes by which A's token ends later
        for x in rest_a:
            y = next(rest_b)
            links.append(x * width + y)
            side_a, side_b, ahead = names[x], names[y], sizes_a[x] - sizes_b[y]
            while ahead:
                if ahead < 0:
                    x = next(rest_a)
                    side_a += "," + names[x]
                    ahead += sizes_a[x]
                else:
                    y = next(rest_b)
                    side_b += "," + names[y]
                    ahead -= sizes_b[y]
                links.append(x * width + y)
            groups.append(side_a + "|" + side_b)
        return ";".join(groups), array("q", links)

    def aligned(self, text: str) -> tuple[int, int, str, np.ndarray] | None:
        """How many tokens of A and of B a whole text has, its groups and its links (see `align`);
        None where a tokenizer changes its bytes."""
        found, start = [], 0
        while start <= len(text):
            cut = _WORD.search(text, start + _CHARS)
            run = text[start : cut.start() if cut else None]
            words = _WORD.split(run) if _WIDE.search(run) else run.split(" ")
            start = cut.end() if cut else len(text) + 1
            for memory in (self.words, self.parts):
                if len(memory) > _KNOWN:
                    memory.clear()
            self._learn([*set(words).difference(self.words)])
            some = [self.words[word] for word in words]
            if None in some:
                return None
            a, b, groups, links = zip(*some, strict=True)
            found.append((sum(a), sum(b), ";".join(groups), b"".join(links)))
        a, b, groups, links = zip(*found, strict=True)
        return sum(a), sum(b), ";".join(groups), np.frombuffer(b"".join(links), dtype=np.int64)

    def tokens(self, text: str) -> tuple[array, array] | None:
        """Both tokenizers' ids of a whole text; None where one of them changes its bytes."""
        found = self.aligned(text)
        if found is None:
            return None
        groups = [group.split("|") for group in found[2].split(";")]
        a, b = (array("i", map(int, ",".join(side).split(","))) for side in zip(*groups, strict=True))
        return a, b


def aligned_texts(docs: DataFrame, files: Files) -> DataFrame:
    """Every text's alignment: doc_id, the columns of `COUNTS`.

    `pairs` numbers the different links of a text (A's id times the size of B's vocabulary, plus
    B's id), and `times` counts how often it has each. A text that is null or empty or that a
    tokenizer changes has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(shared.value)
        for batch in in_runs(batches):
            counts, digests, pairs, times = [], [], [], []
            for text in batch.column(1):
                text = text.as_py()
                found = aligner.aligned(text) if text else None
                if found is None:
                    counts.append((0, 0, 0, 0))
                    digests.append("")
                    pair, count = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
                else:
                    n_a, n_b, groups, links = found
                    counts.append((n_a, n_b, groups.count(";") + 1, len(links)))
                    digests.append(hashlib.sha256(groups.encode()).hexdigest())
                    pair, count = np.unique(links, return_counts=True)
                pairs.append(pair)
                times.append(count.astype(np.int32))
            ends = pa.array(np.cumsum([0, *map(len, pairs)], dtype=np.int32))
            numbers = [pa.array(column) for column in np.array(counts, dtype=np.int64).reshape(-1, 4).T]
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (pairs, times)] if pairs else [
                pa.array([], pa.list_(kind)) for kind in (pa.int64(), pa.int32())
            ]
            names = [field.split()[0] for field in f"doc_id x, {COUNTS}".split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column(0), *numbers, pa.array(digests, pa.string()), *lists], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {COUNTS}")


def link_counts(aligned: DataFrame, size: int) -> DataFrame:
    """How many texts hold each link: pair, texts, and whether no other pair of its A id has
    more. `size` is that of B's vocabulary, so an A id has at most as many pairs."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("texts"))
    most = F.max("texts").over(Window.partitionBy(F.floor(F.col("pair") / size)))
    return counts.select("pair", "texts", (F.col("texts") == most).alias("best"))


def aligned_corpus(docs: DataFrame, files: Files) -> DataFrame:
    """Every text's alignment, weighed by all texts.

    `docs` has `doc_id` and `text`. Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links
    that are their A id's most frequent), count_sum (over all links, how many texts hold each)
    and groups_sha256. Texts without tokens have zeros and an empty digest. Rows that repeat are
    texts of their own.

    The counts of the most frequent pairs are known to every task. Each of the others is in few
    texts, so these are joined with their counts without one key having many rows.
    """
    aligned = aligned_texts(docs, files).withColumn("row", F.monotonically_increasing_id())
    aligned = written(aligned, "aligned")
    size = SentencePieceProcessor(model_proto=files.piece_model).get_piece_size()
    counts = written(link_counts(aligned, size), "links")
    common = counts.orderBy(F.desc("texts"), "pair").limit(COMMON).toArrow().sort_by("pair")
    shared = docs.sparkSession.sparkContext.broadcast([common[name].to_numpy() for name in ("pair", "texts", "best")])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, texts, best = shared.value
        for batch in batches:
            pair, times = batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(batch.num_rows), batch.column(1).value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(known, pair), len(known) - 1)
            hit = known[at] == pair if len(known) else np.zeros(0, dtype=bool)
            sums = np.zeros((2, batch.num_rows), dtype=np.int64)
            np.add.at(sums[0], row[hit], times[hit] * best[at[hit]])
            np.add.at(sums[1], row[hit], times[hit] * texts[at[hit]])
            ends = pa.array(np.append(0, np.cumsum(np.bincount(row[~hit], minlength=batch.num_rows))).astype(np.int32))
            rest = pa.StructArray.from_arrays([pa.array(pair[~hit]), pa.array(times[~hit])], names=["pair", "times"])
            columns = [batch.column(0), *map(pa.array, sums), pa.ListArray.from_arrays(ends, rest)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "n_best", "count_sum", "rest"])

    layout = "row long, n_best long, count_sum long, rest array<struct<pair:long,times:long>>"
    weighed = written(aligned.select("row", "pairs", "times").mapInArrow(weigh, layout), "weighed")
    rest = weighed.select("row", F.inline("rest")).join(counts, "pair").select(
        "row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("texts")).alias("count_sum")
    )
    total = weighed.select("row", "n_best", "count_sum").union(rest).groupBy("row")
    total = total.agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(total, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def align_documents(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The tokens of all documents under two vocabularies, aligned.

    `folder` holds the two tokenizers' files and defaults to TOKENIZER_DIR.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = Files.read(os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
    return aligned_corpus(documents(spark, base), files)
