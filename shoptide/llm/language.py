"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A trigram's vector is the product of its
letters' vectors, each shifted by its place; a text's vector is the sum over its trigrams. A
language's prototype sums the texts labelled with it, and a text gets the language whose
prototype has the highest cosine with its own vector.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.arrow import in_runs
from shoptide.llm.tables import documents

DIMENSIONS = 1024
UNKNOWN = "und"

# A letter's code point picks its vector. Alphabets have vectors of their own; the many letters
# from U+1000 on, such as Chinese ones, are spread over all. Entry 0 marks the edge of a word.
_BITS = 12
_LETTERS = 1 << _BITS
_CHARS = 1 << 17
_TEXTS = 256
_GRAMS = 1 << 12


@functools.cache
def _tables(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Letter vectors for the three places, and the vector number of each code point."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), (_LETTERS, dimensions))
    places = np.stack([np.roll(letters, place, axis=1) for place in range(3)])
    points = np.arange(sys.maxunicode + 1, dtype=np.int32)
    is_letter = np.fromiter((chr(p).isalpha() for p in points), dtype=bool, count=len(points))
    spread = points.astype(np.uint64) * np.uint64(2654435761) % np.uint64(_LETTERS - 1) + np.uint64(1)
    number = np.where(is_letter, np.where(points < _LETTERS, points, spread), 0).astype(np.uint64)
    return places, number


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[str], np.ndarray]]:
    """The texts in runs of bounded length; a long text is cut, its ends overlapping by two."""
    parts, rows, size = [], [], 0
    for row, text in enumerate(texts):
        text = (text or "").lower()
        for start in range(0, max(len(text), 1), _CHARS):
            part = text[max(0, start - 2) : start + _CHARS]
            if parts and (size + len(part) > _CHARS or len(parts) == _TEXTS):
                yield parts, np.array(rows)
                parts, rows, size = [], [], 0
            parts.append(part)
            rows.append(row)
            size += len(part)
    if parts:
        yield parts, np.array(rows)


def bundle(texts: list[str | None], groups: np.ndarray, count: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The summed trigram vectors of each of `count` groups; text i belongs to groups[i].

    A trigram holds at least one letter; what is not a letter counts as a word edge, and
    several edges in a row as one. The work and memory of a step are bounded for any text.
    """
    places, number = _tables(dimensions)
    out = np.zeros((count, dimensions), dtype=np.float32)
    for parts, rows in _pieces(texts):
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) + 2
        points = np.frombuffer(f" {'  '.join(parts)} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letters, owner = number[points], np.repeat(np.arange(len(parts)), lengths)
        keep = np.ones(len(letters), dtype=bool)
        keep[1:] = (letters[1:] > 0) | (letters[:-1] > 0) | (owner[1:] != owner[:-1])
        letters, owner = letters[keep], owner[keep]
        code = letters[:-2] << np.uint64(2 * _BITS) | letters[1:-1] << np.uint64(_BITS) | letters[2:]
        good = (owner[2:] == owner[:-2]) & (code > 0)
        code, owner = code[good], owner[:-2][good]
        if not len(code):
            continue
        distinct, gram = np.unique(code, return_inverse=True)
        into, owner_group = np.unique(groups[rows], return_inverse=True)
        owner = owner_group[owner]
        for first in range(0, len(distinct), _GRAMS):
            some = distinct[first : first + _GRAMS].astype(np.int64)
            last = _LETTERS - 1
            vectors = places[0][some >> 2 * _BITS] * places[1][some >> _BITS & last] * places[2][some & last]
            vectors = vectors.astype(np.float32)
            here = slice(None) if len(distinct) <= _GRAMS else (gram >= first) & (gram < first + _GRAMS)
            cells = owner[here] * len(some) + gram[here] - first
            counts = np.bincount(cells, minlength=len(into) * len(some)).reshape(len(into), -1)
            out[into] += counts.astype(np.float32) @ vectors
    return out


def language_prototypes(
    docs: DataFrame, text: str = "text", lang: str = "lang", dimensions: int = DIMENSIONS
) -> dict[str, np.ndarray]:
    """The unit prototype of every language that labels a text with letters.

    All labelled rows count. One vector per language reaches the driver, whatever the number
    of texts. Rows whose language is null teach nothing.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in in_runs(batches):
            names = batch.column(1).to_pylist()
            distinct = sorted(set(names))
            where = {name: i for i, name in enumerate(distinct)}
            groups = np.array([where[name] for name in names], dtype=np.int64)
            vectors = bundle(batch.column(0).to_pylist(), groups, len(distinct), dimensions)
            for name, vector in zip(distinct, vectors.astype(np.float64), strict=True):
                total[name] = total.get(name, 0) + vector
        for name, vector in total.items():
            columns = [pa.array([name] * dimensions), pa.array(np.arange(dimensions, dtype=np.int32)), pa.array(vector)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "place", "value"])

    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    parts = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).mapInArrow(
        sums, "lang string, place int, value double"
    )
    found: dict[str, np.ndarray] = {}
    for name, place, value in parts.groupBy("lang", "place").agg(F.sum("value")).collect():
        found.setdefault(name, np.zeros(dimensions))[place] = value
    lengths = {name: np.linalg.norm(vector) for name, vector in found.items()}
    return {name: (found[name] / lengths[name]).astype(np.float32) for name in sorted(found) if lengths[name]}


def predicted_language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """The nearest language of a text and the cosine with it, from 0 to 1.

    A text that is null or has no letter is `und` with 0, as is every text when nothing was
    learned. Equal cosines go to the first language by name.
    """
    names = np.array([*prototypes, UNKNOWN], dtype=object)
    matrix = np.stack([*prototypes.values()], axis=1) if prototypes else None

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_runs(batches):
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if matrix is not None and len(texts):
                vectors = bundle(texts.to_pylist(), np.arange(len(texts)), len(texts), matrix.shape[0])
                length = np.linalg.norm(vectors, axis=1)
                some = length > 0
                cosine = (vectors @ matrix)[some] / length[some, None]
                best[some] = cosine.argmax(axis=1)
                score[some] = np.clip(cosine.max(axis=1), 0, 1)
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(score)], names=["lang", "score"]
            )

    return predict(text)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document falls into the part kept for testing; a null id counts as ''."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % parts == part


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    One row per row of `documents`; `held_out` marks those that taught nothing.
    """
    docs = documents(spark, base).select("doc_id", "text", "lang", held_out(F.col("doc_id"), 4, 2).alias("held_out"))
    prototypes = language_prototypes(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", predicted_language(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
