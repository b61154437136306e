"""Token alignment against merging the two lists of token ends one by one."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetstar.llm import alignment
from fleetstar.llm.subwords import encoding, vocabulary_file


@pytest.mark.parametrize("seed", range(6))
def test_shared_cuts_and_links_of_random_lists(seed):
    draw = np.random.default_rng(seed)
    size = [5, 40, 400, 400, 3000, 3000][seed]
    share = [0.5, 0.5, 0.05, 0.9, 0.3, 0.02][seed]
    a, b = (np.unique([0, size, *np.flatnonzero(draw.random(size) < share)]) for _ in range(2))
    in_a, in_b = alignment.shared_cuts(a, b)
    assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
    overlaps = {(i, j) for i in range(len(a) - 1) for j in range(len(b) - 1) if a[i] < b[j + 1] and b[j] < a[i + 1]}
    found = list(zip(*(x.tolist() for x in alignment.linked_tokens(a, b, in_a, in_b)), strict=True))
    assert set(found) == overlaps and len(found) == len(overlaps)


def plainly_aligned(texts):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    spelled = encoding(vocabulary_file())
    rows, counts = [], Counter()
    for text in texts:
        a, b = (tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        a_bytes = [spelled.decode_single_token_bytes(i) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(pieces.id_to_piece, b), strict=True)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        links, groups, i, j, start = [], [], 0, 0, (0, 0)
        a_end, b_end = len(a_bytes[0]), len(b_bytes[0])
        while True:
            links.append((a[i], b[j]))
            ends = a_end, b_end
            if ends[0] == ends[1]:
                groups.append(",".join(map(str, a[start[0] : i + 1])) + "|" + ",".join(map(str, b[start[1] : j + 1])))
                start = i + 1, j + 1
                if i + 1 == len(a):
                    break
            if ends[0] <= ends[1]:
                i += 1
                a_end += len(a_bytes[i])
            if ends[1] <= ends[0]:
                j += 1
                b_end += len(b_bytes[j])
        counts.update(links)
        rows.append((a, b, links, groups))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(len(a), len(b), len(g), len(li), sum(counts[x] == best[x[1]] for x in li), sum(counts[x] for x in li), ";".join(g)) for a, b, li, g in rows]


TEXTS = [
    "The quick brown fox's 12,345 jumps.", "The quick brown fox's 12,345 jumps.", None, "", " ", "  two  blanks\n\n\ttab ", "<s> <|endoftext|> </s>",
    "a ▁ that is no blank", "漢字とかな 😀 naïve Überprüfung", "x" * 3000, "unbreakable" * 500 + " end", "word " * 20_000, "\x00\x01", "é",
]


def test_documents_align_as_when_merged_token_by_token(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 4000)
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, block string, place int").repartition(2)
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_tokens(docs).collect()}
    assert found == dict(enumerate(plainly_aligned(TEXTS)))


def test_no_documents_and_documents_without_tokens(spark):
    docs = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert sorted(alignment.align_tokens(docs, digest=True).collect(), key=str) == [(1, 0, 0, 0, 0, 0, 0, ""), (None, 0, 0, 0, 0, 0, 0, "")]
    assert alignment.align_tokens(docs.limit(0)).count() == 0
