"""Pack token sequences: whole documents side by side, none of them cut without need.

Documents become pieces of at most one sequence's length, and pieces go to sequences by best
fit, longest first. Local search then improves that: the emptiest sequence gives pieces to fuller ones, moved
whole or exchanged one for one or two for one, as long as the sum of squared fills grows,
until it is empty. This happens in groups of bounded size. What sequences a group leaves open
are dealt to new, fewer groups and packed again, so that in the end few stay open overall.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptide.llm.arrow import in_runs
from shoptide.llm.bpe import byte_characters
from shoptide.llm.tables import documents, written

CAPACITY = 4096
# Follows every document.
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

# Pieces packed together, and the free share from which a sequence is open.
GROUP = 4096
OPEN = 1 / 64

# Bytes of a text split at once, and words whose tokens an encoder remembers.
_BYTES = 1 << 20
_KNOWN = 300_000
_SPACE = re.compile(rb"\s")

# Latin words, which need no normal form, and how the vocabulary splits a word in lower case.
_LATIN = re.compile("[!-~\u00c0-\u024f]+")
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordEncoder:
    """Token ids of texts under a vocabulary that never joins words, which it remembers.

    White space parts words and has no tokens of its own. Strings that name special tokens are
    ordinary text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.spelling = dict(enumerate(byte_characters()))
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        if not part.isascii() or not part.isalnum():
            part = part.encode().decode("latin-1").translate(self.spelling)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(part)]).tobytes()

    def _word(self, word: str) -> bytes:
        if not _LATIN.fullmatch(word):
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        word = word.lower()
        parts = [word] if word.isalpha() else _PARTS.findall(word)
        for part in parts:
            if part not in self.parts:
                self.parts[part] = self._part(part)
        return b"".join([self.parts[part] for part in parts])

    def __call__(self, text: str | None) -> np.ndarray:
        data, start, found = (text or "").encode(), 0, []
        while start < len(data):
            cut = _SPACE.search(data, start + _BYTES)
            end = cut.start() if cut else len(data)
            words = data[start:end].split()
            for memory in (self.known, self.parts):
                if len(memory) > _KNOWN:
                    memory.clear()
            for word in set(words).difference(self.known):
                self.known[word] = self._word(word.decode())
            found += [self.known[word] for word in words]
            start = end
        return np.frombuffer(b"".join(found), dtype="<u4")


def token_pieces(docs: DataFrame, definition: Broadcast, capacity: int = CAPACITY) -> DataFrame:
    """Every document's token ids, in pieces: doc_id, piece, start, length, ids.

    `docs` has `doc_id` and `text`; `definition` is the tokenizer's JSON. A document ends with
    `END_ID`, which is all that a null or empty text has. Only a longer document than
    `capacity` is cut, into pieces of that length and a last one. `ids` are little-endian
    unsigned 32-bit numbers. Rows that repeat stay repeated.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(definition.value)
        for batch in in_runs(batches):
            rows, pieces, ids = [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = np.append(encode(text.as_py()), np.uint32(END_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(tokens), capacity)):
                    rows.append(row)
                    pieces.append(piece)
                    ids.append(tokens[start : start + capacity].tobytes())
            columns = [
                batch.column(0).take(pa.array(rows, pa.int64())),
                pa.array(pieces, pa.int32()),
                pa.array([piece * capacity for piece in pieces], pa.int64()),
                pa.array([len(i) // 4 for i in ids], pa.int32()),
                pa.array(ids, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    layout = f"doc_id {kind}, piece int, start long, length int, ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, layout)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length: of those with room for it, the fullest, or else a new one."""
    room: dict[int, list[int]] = {}
    rooms, bins, home = 0, 0, np.empty(len(lengths), dtype=np.int64)  # `rooms` has a bit for each free space
    for at, length in enumerate(lengths.tolist()):
        if fits := rooms >> length:
            free = length + (fits & -fits).bit_length() - 1
            found = room[free].pop()
            if not room[free]:
                rooms ^= 1 << free
        else:
            free, found, bins = capacity, bins, bins + 1
        free -= length
        home[at] = found
        room.setdefault(free, []).append(found)
        rooms |= 1 << free
    return home


def improved(lengths: np.ndarray, home: np.ndarray, capacity: int) -> np.ndarray:
    """The bins of `home` after local search, with as many of them emptied as it manages.

    The emptiest bin hands over one or two of its pieces, for one or none in return. Of all
    such exchanges with fuller bins, the one that adds most to the sum of squared fills is made,
    until the bin is empty or has no more to offer; then the next bin's turn comes. It ends when
    a whole turn of all bins changes nothing.
    """
    home = home.copy()
    fill = np.bincount(home, weights=lengths).astype(np.int64)
    bins = np.arange(len(fill))
    least = math.ceil(lengths.sum() / capacity)
    tried, changed = fill == capacity, False
    while (fill > 0).sum() > least:
        if tried.all():
            if not changed:
                break
            tried, changed = (fill == capacity) | (fill == 0), False
        source = int(np.where(tried, capacity + 1, fill).argmin())
        mine = np.flatnonzero(home == source)
        first, second = np.triu_indices(len(mine))  # the diagonal stands for single pieces
        given = lengths[mine[first]] + np.where(first == second, 0, lengths[mine[second]])
        given, pick = np.unique(given, return_index=True)

        taken, owner = np.append(lengths, np.zeros(len(bins), dtype=lengths.dtype)), np.append(home, bins)
        best = np.searchsorted(given, capacity - fill[owner] + taken, side="right") - 1
        grown = np.where(best >= 0, given[best], 0) - taken
        gain = grown * (fill[owner] - fill[source] + grown)
        gain[(grown <= 0) | (owner == source) | (fill[owner] < fill[source]) | (fill[owner] == 0)] = 0
        at = int(gain.argmax())
        if gain[at] <= 0:
            tried[source] = True
            continue
        target, pair = owner[at], pick[best[at]]
        home[mine[[first[pair], second[pair]]]] = target
        if at < len(lengths):
            home[at] = source
        fill[target] += grown[at]
        fill[source] -= grown[at]
        tried[source], changed = fill[source] == 0, True
    return home


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: the sequence of each and its place there.

    `pieces` has `length`, from 1 to `capacity`; columns named like the two new ones are
    replaced. Pieces of one sequence lie side by side from 0 on, without gaps. Rows that repeat
    are pieces of their own. Sequence ids are unique, and otherwise say nothing.
    """
    kept = [F.col("whole")[name].alias(name) for name in pieces.columns if name not in ("sequence_id", "offset")]
    rows = written(pieces.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("whole")), "pieces")

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("row", "ascending")])
        row, length = group["row"].to_numpy(), group["length"].to_numpy().astype(np.int64)
        home = improved(length, best_fit(length, capacity), capacity)
        order = np.argsort(home, kind="stable")
        row, length, home = row[order], length[order], home[order]
        _, first, size = np.unique(home, return_index=True, return_counts=True)
        ends = np.cumsum(length)
        start = np.repeat(ends[first] - length[first], size)
        free = capacity - np.repeat(np.add.reduceat(length, first), size)
        columns = [row, length.astype(np.int32), np.repeat(row[first], size), (ends - length - start).astype(np.int32), free > capacity * OPEN]
        return pa.Table.from_arrays([*map(pa.array, columns)], names=["row", "length", "sequence_id", "offset", "open"])

    places = rows.where(F.col("whole.length") >= capacity).select("row", F.col("row").alias("sequence_id"), F.lit(0).alias("offset"))
    rest = rows.where(F.col("whole.length") < capacity).select("row", F.col("whole.length").cast("int").alias("length"))
    left = rest.count()
    while left:
        groups = math.ceil(left / GROUP)
        dealt = rest.withColumn("group", F.pmod(F.xxhash64("row", F.lit(groups)), F.lit(groups)))
        found = dealt.groupBy("group").applyInArrow(
            pack, "row long, length int, sequence_id long, offset int, open boolean"
        )
        found = written(found, "packed")
        before, left = left, found.where("open").count()
        if groups == 1 or left > before / 2:  # what is open now stays so
            left = 0
        else:
            rest, found = found.where("open").select("row", "length"), found.where("not open")
        places = places.union(found.select("row", "sequence_id", "offset"))
    return rows.join(places, "row").select(*kept, "sequence_id", F.col("offset").cast("long").alias("offset"))


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and the `ids` of its pieces in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_documents(spark: SparkSession, base: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens: where each piece lies.

    `tokenizer_path` defaults to the word vocabulary in the folder TOKENIZER_DIR.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    pieces = token_pieces(documents(spark, base), definition)
    pieces = pieces.select("doc_id", "piece", "start", F.col("length").cast("long"), F.crc32("ids").alias("ids_crc32"))
    return packed(pieces)
