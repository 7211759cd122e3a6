"""Score texts with a subword language model.

The model draws pieces of an existing byte-level vocabulary independently. A word can be cut
into pieces in many ways, and its probability is the sum over all of them: a forward pass
over the lattice of cuts. Piece probabilities are learned from the training texts: first from
one cut of each word, then from how often each piece is expected over all cuts. A plain word
model, learned from the same texts, is reported beside the score.

Both models work word by word. Common words, of which there can be only so many, are known to
every task. For the others, texts are handled in blocks that carry a table of their own words
only, so no task needs the whole vocabulary.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.bpe import RANKS_FILE, Encoder, read_ranks, tokenizer_definition
from shoptide.llm.language import held_out
from shoptide.llm.tables import documents, written

# Characters of the texts in a block, on average, and words counted before they are passed on.
BLOCK = 1 << 24
_WORDS = 500_000

# A word is common if it makes up this share of all tokens; there are 200,000 at most.
COMMON = 5e-6

# The end of a text, a token like a word. White space can't occur in words.
END = b"\n"
SMOOTHING = 0.1

# How often piece probabilities are learned anew from all cuts.
TURNS = 3
# Bytes of the words that go through a lattice at once.
_CELLS = 1 << 15


def words_of(text: str | None) -> list[bytes]:
    """What ASCII white space separates, A-Z in lower case, and then the end."""
    return [*(text or "").encode().lower().split(), END]


class Lattice:
    """All ways to cut words into pieces, for many words at once.

    `pieces` has the natural logarithm of each piece's probability, and every single byte is a
    piece. Words of like length go side by side through the forward recursion, in runs of
    bounded size.
    """

    def __init__(self, pieces: dict[bytes, float]):
        self.scores = np.array([*pieces.values(), -np.inf])  # the last is for what is no piece
        self.tables = {}
        names = [*pieces]
        lengths = np.array([*map(len, names)])
        for length in np.unique(lengths).tolist():
            numbers = np.flatnonzero(lengths == length)
            data = np.frombuffer(b"".join([names[i] for i in numbers]), dtype=np.uint8).reshape(-1, length)
            key = np.zeros(len(numbers), dtype=np.uint64)
            for column in data.T:
                key = self._longer(key, column)
            order = np.argsort(key)
            self.tables[length] = key[order], numbers[order].astype(np.int32)

    @staticmethod
    def _longer(key: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The hash of strings that go on by one byte."""
        key = (key + byte + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        return key ^ (key >> np.uint64(29))

    def _runs(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, dict[int, np.ndarray], np.ndarray]]:
        """Per run: the words' places and lengths, the piece of each length at each byte, and
        the log of all ways to get to each byte."""
        lengths = np.array([*map(len, words)], dtype=np.int64)
        order = np.argsort(lengths, kind="stable")
        start = 0
        while start < len(order):
            # Words up to a quarter longer than the first share a run.
            fit = np.searchsorted(lengths[order], lengths[order[start]] * 1.25 + 1, side="right")
            end = min(fit, start + max(1, _CELLS // int(lengths[order[fit - 1]] + 1)))
            some = order[start:end]
            wide = int(lengths[some[-1]])
            # What fills a row up is a piece too, so that no way ends nowhere; it counts for nothing.
            data = b"".join([words[i].ljust(wide, words[i][:1]) for i in some])
            data = np.frombuffer(data, dtype=np.uint8).reshape(-1, wide)
            pieces, key = {}, np.zeros(data.shape, dtype=np.uint64)
            for length in range(1, min(wide, max(self.tables)) + 1):
                key = self._longer(key[:, : wide - length + 1], data[:, length - 1 :])
                if length in self.tables:
                    keys, numbers = self.tables[length]
                    at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                    found = np.where(keys[at] == key, numbers[at], np.int32(len(self.scores) - 1))
                    if (found < len(self.scores) - 1).any():
                        pieces[length] = found
            ahead = np.zeros((len(some), wide + 1))
            for to in range(1, wide + 1):
                ways = np.stack([ahead[:, to - n] + self.scores[f[:, to - n]] for n, f in pieces.items() if n <= to])
                top = ways.max(axis=0)
                ahead[:, to] = top + np.log(np.exp(ways - top).sum(axis=0))
            yield some, lengths[some], pieces, ahead
            start = end

    def log10(self, words: list[bytes]) -> np.ndarray:
        """log10 of each word's probability, summed over all ways to cut it."""
        out = np.zeros(len(words))
        for some, lengths, _, ahead in self._runs(words):
            out[some] = ahead[np.arange(len(some)), lengths] / math.log(10)
        return out

    def expected(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, which occur `counts` times."""
        total = np.zeros(len(self.scores))
        for some, lengths, pieces, ahead in self._runs(words):
            reached = np.zeros(ahead.shape)  # how often a cut lies at each byte
            reached[np.arange(len(some)), lengths] = counts[some]
            shares = {n: np.zeros(found.shape, dtype=np.float32) for n, found in pieces.items()}
            for to in range(ahead.shape[1] - 1, 0, -1):
                for n, found in pieces.items():
                    if n <= to:
                        way = ahead[:, to - n] + self.scores[found[:, to - n]] - ahead[:, to]
                        shares[n][:, to - n] = part = reached[:, to] * np.exp(way)
                        reached[:, to - n] += part
            for n, found in pieces.items():
                total += np.bincount(found.ravel(), weights=shares[n].ravel(), minlength=len(total))
        return total[:-1]


def _word_counts(docs: DataFrame) -> DataFrame:
    """(word, count) of all texts; words of held-out texts alone have the count 0."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def told() -> pa.RecordBatch:
            columns = [pa.array([*seen], pa.binary()), pa.array([*seen.values()], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["word", "count"])

        for batch in batches:
            for text, test in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = words_of(text.as_py())
                seen.update(dict.fromkeys(words, 0) if test else words)
                if len(seen) > _WORDS:
                    yield told()
                    seen.clear()
        if seen:
            yield told()

    found = docs.select("text", "held_out").mapInArrow(counts, "word binary, count long")
    return found.groupBy("word").agg(F.sum("count").alias("count"))


def _rare_words(docs: DataFrame, common: Broadcast) -> DataFrame:
    """(block, word): the words of every block that aren't common ones."""

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, set[bytes]] = {}
            for block, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                seen.setdefault(block, set()).update(set(words_of(text.as_py())).difference(common.value[0]))
            for block, words in seen.items():
                columns = [pa.array([block] * len(words), pa.int32()), pa.array([*words], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "word"])

    return docs.select("block", "text").mapInArrow(rare, "block int, word binary").distinct()


def _learned(counts: DataFrame, ranks: dict[bytes, int], smoothing: float) -> dict[bytes, float]:
    """The natural logarithm of each piece's probability, by the summed `counts` (piece, count).

    One count per piece reaches the driver.
    """
    total = dict(counts.groupBy("piece").agg(F.sum("count")).collect())
    least = math.log(sum(total.values()) + smoothing * len(ranks))
    return {piece: math.log(total.get(rank, 0) + smoothing) - least for piece, rank in ranks.items()}


def piece_scores(words: DataFrame, ranks: dict[bytes, int], smoothing: float = SMOOTHING) -> dict[bytes, float]:
    """The natural logarithm of each vocabulary piece's probability.

    `words` has `word` and `count`. Every word is first cut by the vocabulary's own merges,
    behind the space that starts it. The probabilities that this gives weigh all cuts of each
    word, and the pieces expected over them give better ones, for several turns.
    """
    context = words.sparkSession.sparkContext
    definition = context.broadcast(tokenizer_definition(ranks))

    def told(total: np.ndarray) -> pa.RecordBatch:
        some = np.flatnonzero(total)
        return pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["piece", "count"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition.value)
        total = np.zeros(max(ranks.values()) + 1)
        for batch in batches:
            for word, count in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for token in encoder.model.tokenize(encoder.spell(spelled(word))):
                    total[token.id] += count
        yield told(total)

    words, layout = words.select("word", "count"), "piece long, count double"
    found = _learned(words.mapInArrow(merged, layout), ranks, smoothing)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(scores.value)
        total = np.zeros(len(ranks))
        for batch in batches:
            some = [spelled(word) for word in batch.column(0).to_pylist()]
            total += lattice.expected(some, batch.column(1).to_numpy())
        summed = np.zeros(max(ranks.values()) + 1)
        summed[[ranks[piece] for piece in scores.value]] = total
        yield told(summed)

    for _ in range(TURNS):
        scores = context.broadcast(found)
        found = _learned(words.mapInArrow(expected, layout), ranks, smoothing)
    return found


def spelled(word: bytes) -> bytes:
    """A word as the vocabulary sees it: behind a space, unless it is the end."""
    return word if word == END else b" " + word


def _values(words: pa.Table, tokens: int, types: int) -> np.ndarray:
    """Of each word: log10 under the word model and the subword model, whether it is known."""
    count = words["count"].to_numpy()
    least = math.log10(max(tokens + SMOOTHING * (types + 1), SMOOTHING))
    return np.stack([np.log10(count + SMOOTHING) - least, words["score"].to_numpy(), count > 0], axis=1)


def score_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Scores of every text under the subword model and the word model.

    `docs` has `doc_id`, `text` and `held_out` (such texts teach nothing). Null counts as
    empty, and an empty text is its end alone. Returns doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score; scores are log10 probabilities.
    """
    spark = docs.sparkSession
    size = docs.agg(F.count(F.lit(1)), F.sum(F.length("text"))).first()
    blocks = max(1, ((size[1] or 0) + size[0]) // BLOCK)
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    docs = docs.select("doc_id", "text", "held_out", block.alias("block"))

    words = written(_word_counts(docs), "words")
    known = words.where("count > 0")
    tokens, types = known.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    shared = spark.sparkContext.broadcast(piece_scores(known, ranks))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(shared.value)
        for batch in batches:
            score = lattice.log10([spelled(word) for word in batch.column(0).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())], names=["word", "count", "score"])

    scored = written(words.mapInArrow(scores, "word binary, count long, score double"), "word-scores")
    often = scored.where((F.col("count") > 0) & (F.col("count") >= tokens * COMMON)).toArrow()
    common = spark.sparkContext.broadcast(({w: i for i, w in enumerate(often["word"].to_pylist())}, _values(often, tokens, types)))
    tables = _rare_words(docs, common).join(scored, "word")

    def total(key: tuple, texts: pa.Table, words: pa.Table) -> pa.Table:
        often, values = common.value
        rare = {word: i for i, word in enumerate(words["word"].to_pylist(), len(often))}
        values = np.concatenate([values, _values(words, tokens, types)])
        rows = []
        for text in texts["text"]:
            at = [often[word] if word in often else rare[word] for word in words_of(text.as_py())]
            rows.append([len(at), *values[at].sum(axis=0)])
        length, base, score, known = np.array(rows, dtype=np.float64).reshape(-1, 4).T
        found = [pa.array(length.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)]
        return pa.Table.from_arrays(
            [texts["doc_id"], texts["held_out"], *found],
            names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.groupBy("block").cogroup(tables.groupBy("block")).applyInArrow(
        total, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return found.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def score_documents(spark: SparkSession, base: str, ranks_path: str | None = None) -> DataFrame:
    """Scores of all documents by models that nine tenths of them taught.

    `ranks_path` defaults to the multilingual rank file in the folder TOKENIZER_DIR.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    docs = documents(spark, base).select("doc_id", "text", held_out(F.col("doc_id"), 10, 0).alias("held_out"))
    return score_texts(docs, ranks)
