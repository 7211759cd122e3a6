"""Token alignment against plain versions of both tokenizers and of the overlap of bytes."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoptide.llm import alignment
from shoptide.llm.bpe import byte_characters

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_FILE, alignment.PIECE_FILE)]
TEXTS = [
    None,
    "",
    " ",
    "It's a test,  of\n\n two 😀 tokenizers\t\u0085 x　y ",
    "a▁b",  # the piece model takes this character for a space
    "ends in a space ",
    "<|endoftext|> </s> <0x41> naïve Übermaß 日本語",
    "the the the cat",
    "the the the cat",
    "antidisestablishmentarianism " * 9000,
]


def plain_alignment(texts):
    """Per text: both ids, groups and links, from the tokenizers' whole encodings."""
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    byte_of = {char: byte for byte, char in enumerate(byte_characters())}
    out = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids_a = a.encode(whole.decode(), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        parts_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        pieces = [b.id_to_piece(i) for i in ids_b]
        parts_b = [
            bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(ids_b, pieces, strict=True)
        ]
        if not text or b"".join(parts_a) != whole or b"".join(parts_b) != whole:
            out.append(([], [], [], []))
            continue
        spans = []
        for ids, parts in ((ids_a, parts_a), (ids_b, parts_b)):
            end, found = 0, []
            for i, part in zip(ids, parts, strict=True):
                found.append((end, end + len(part), i))
                end += len(part)
            spans.append(found)
        shared = sorted({s[1] for s in spans[0]} & {s[1] for s in spans[1]})
        groups = []
        at = [0, 0]
        for end in shared:
            group = []
            for side in range(2):
                ids = []
                while at[side] < len(spans[side]) and spans[side][at[side]][1] <= end:
                    ids.append(str(spans[side][at[side]][2]))
                    at[side] += 1
                group.append(",".join(ids))
            groups.append("|".join(group))
        links, low = [], 0
        for start, end, i in spans[0]:
            while spans[1][low][1] <= start:
                low += 1
            near = low
            while near < len(spans[1]) and spans[1][near][0] < end:
                links.append((i, spans[1][near][2]))
                near += 1
        out.append((ids_a, ids_b, groups, links))
    return out


@pytest.mark.parametrize("common", [alignment.COMMON, 5])
def test_alignment_equals_a_plain_version(spark, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON", common)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string").repartition(3)
    rows = {r.doc_id: r for r in alignment.aligned_corpus(docs, alignment.Files.read(*PATHS)).collect()}
    plain = plain_alignment(TEXTS)
    count = Counter(link for *_, links in plain for link in set(links))
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    for i, (ids_a, ids_b, groups, links) in enumerate(plain):
        best = sum(count[link] == most[link[0]] for link in links)
        wanted = (len(ids_a), len(ids_b), len(groups), len(links), best, sum(count[link] for link in links))
        assert tuple(rows[i])[1:7] == wanted, TEXTS[i] and TEXTS[i][:50]
        assert rows[i].groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    assert alignment.aligned_corpus(docs.where("false"), alignment.Files.read(*PATHS)).count() == 0


def test_odd_texts_are_tokenised_like_whole_ones():
    draw = random.Random(4)
    pool = ["a", "The", "'s", " ", "  ", "\n", "\t", "\r", ";", "1", "é", "é", "\x1c", "\x85", "\xa0", "　", "▁", "😀", "\x00", "ﬁ"]
    texts = ["".join(draw.choices(pool, k=draw.randint(1, 14))) for _ in range(3000)]
    aligner = alignment.Aligner(alignment.Files.read(*PATHS))
    for text, (ids_a, ids_b, groups, links) in zip(texts, plain_alignment(texts), strict=True):
        tokens = aligner.tokens(text)
        assert (tokens is None) == (not ids_a), repr(text)
        if tokens:
            assert [t.tolist() for t in tokens] == [ids_a, ids_b], repr(text)
            found, numbers = aligner.align(*tokens)
            assert found == ";".join(groups) and sorted(numbers.tolist()) == sorted(a * 32000 + b for a, b in links)


def test_each_word_is_aligned_once(monkeypatch):
    aligner = alignment.Aligner(alignment.Files.read(*PATHS))
    seen, align = [], aligner.align
    monkeypatch.setattr(aligner, "align", lambda a, b: seen.append(1) or align(a, b))
    counts = [aligner.aligned(text)[:2] for text in ("the cat and the dog", "the dog and the cat and the dog")]
    assert counts == [(5, 5), (8, 8)] and len(seen) == 4
