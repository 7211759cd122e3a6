"""Find and mask credentials in texts.

Each rule is a regular expression. A block of texts gets a trigram index, each rule's
trigram query picks the texts that can match, and only those are searched; a rule without
mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.arrow import in_runs
from shoptide.llm.tables import documents
from shoptide.llm.trigrams import TrigramIndex, case_blind, trigram_query


@dataclass(frozen=True)
class Rule:
    """`pattern` finds a secret of `kind` where its `group` has at least `least` characters."""

    kind: str
    pattern: re.Pattern
    group: int = 0
    least: int = 0


# The first three kinds are the base report; the others have formats of their own.
BASE_KINDS = ("assign", "access", "hex")
RULES = (
    Rule(
        "assign",
        case_blind(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        group=2,
        least=8,
    ),
    Rule("access", re.compile(r"AKIA[A-Z0-9]+"), least=16),
    Rule("hex", re.compile(r"[0-9a-f]{32,}")),
    # A header alone is no secret: the key's text and its last line must follow.
    Rule(
        "private_key",
        re.compile(
            r"-----BEGIN (?:RSA |EC |DSA |OPENSSH )?PRIVATE KEY-----\s*(?:[A-Za-z-]+: [^\n]*\s+)*"
            r"[A-Za-z0-9+/=]{16,}[A-Za-z0-9+/=\s]*-----END (?:RSA |EC |DSA |OPENSSH )?PRIVATE KEY-----"
        ),
    ),
    Rule("code_host", re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}")),
)

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and the offsets of its texts."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def spans_of_block(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, int]]]:
    """For each text, its secrets as (start, rule number, end), in that order."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    if not len(texts):
        return found
    texts = texts.fill_null("")
    queries = [trigram_query(r.pattern.pattern, r.pattern.flags & ~re.UNICODE) for r in rules]
    index = TrigramIndex(*_text_bytes(texts), {g for q in queries if q for grams in q for g in grams})
    for number, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        for row in index.candidates(query):
            for m in rule.pattern.finditer(texts[int(row)].as_py()):
                if m.end(rule.group) - m.start(rule.group) >= rule.least:
                    found[row].append((m.start(), number, m.end()))
    for spans in found:
        spans.sort()
    return found


def secret_spans(text: Column) -> Column:
    """The secrets of a text: kind, start and end in characters, ordered by start.

    A null or empty text has none. Secrets of different kinds may overlap.
    """

    @F.arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = pa.array([r.kind for r in RULES])
        for texts in in_runs(batches):
            found = spans_of_block(texts)
            flat = np.array([s for spans in found for s in spans], dtype=np.int32).reshape(-1, 3)
            fields = [kinds.take(pa.array(flat[:, 1])), pa.array(flat[:, 0]), pa.array(flat[:, 2])]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(
                pa.array(ends), pa.StructArray.from_arrays(fields, names=["kind", "start", "end"])
            )

    return find(text)


def masked_text(text: Column, mask: str = "[secret]") -> Column:
    """The text with every secret, overlapping ones together, replaced by `mask`.

    A null text stays null.
    """

    @F.arrow_udf("string")
    def hide(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_runs(batches):
            out = []
            for text, spans in zip(texts, spans_of_block(texts), strict=True):
                whole = text.as_py()
                if spans:
                    parts, done = [], 0
                    for start, _, end in spans:
                        if start >= done:
                            parts += [whole[done:start], mask]
                        done = max(done, end)
                    whole = "".join([*parts, whole[done:]])
                out.append(whole)
            yield pa.array(out, pa.string())

    return hide(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts by base kind, a digest of the base spans, all spans.

    One row per row of `documents`, repeated or null ids included.
    """
    found = documents(spark, base).select("doc_id", secret_spans(F.col("text")).alias("found"))
    base_spans = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [
        F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_joined(base_spans).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
    )
