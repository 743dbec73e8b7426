"""Alignment of two tokenizers against comparing all their tokens."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from budgetlens.llm import alignment

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("sizes", [(0, 0), (1, 1), (40, 900), (300, 500), (500, 300)])
def test_links_and_groups_equal_all_comparisons(sizes, monkeypatch):
    monkeypatch.setattr(alignment, "STRIDE", 16)
    pick = random.Random(sum(sizes))
    total = 3 * max(sizes)
    a, b = (np.array(sorted({*pick.sample(range(1, total), n - 1), total} if n else []), np.int64) for n in sizes)
    a_links, b_links, a_cuts, b_cuts = alignment.align(a, b)
    a_starts, b_starts = np.concatenate([[0], a])[:-1], np.concatenate([[0], b])[:-1]
    assert sorted(zip(a_links.tolist(), b_links.tolist(), strict=True)) == \
        [
        (i, j) for i in range(len(a)) for j in range(len(b)) if max(a_starts[i], b_starts[j]) < min(a[i], b[j])]
    both = sorted({*a.tolist()} & {*b.tolist()})
    assert a_cuts.tolist() == [1 + a.tolist().index(e) for e in both]
    assert b_cuts.tolist() == [1 + b.tolist().index(e) for e in both]


def brute_force(texts):
    """Every document's columns, from comparing each token with each."""
    plain, model = Tokenizer.from_file(BPE), SentencePieceProcessor(model_file=PIECES)
    plain.encode_special_tokens = True
    a_bytes, b_bytes = alignment.byte_level_vocabulary(plain), alignment.piece_vocabulary(model)
    links, groups = [], []
    for text in texts:
        a = plain.encode(" " + text, add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        if b"".join(b_bytes[i] for i in b) != (" " + (text or "")).encode():
            a, b = [], []
        ends = [np.cumsum([len(v[i]) for i in ids]).tolist() for v, ids in ((a_bytes, a), (b_bytes, b))]
        starts = [[0, *e][:-1] for e in ends]
        links.append([(x, y) for x, s, e in zip(a, starts[0], ends[0], strict=True)
                      for y, t, f in zip(b, starts[1], ends[1], strict=True) if max(s, t) < min(e, f)])
        cuts = [0, *sorted({*ends[0]} & {*ends[1]})]
        groups.append([tuple(",".join(str(i) for i, e in zip(ids, es, strict=True) if lo < e <= hi)
                             for ids, es in zip((a, b), ends, strict=True)) for lo, hi in zip(cuts, cuts[1:])])
        links[-1] = (len(a), len(b), links[-1])
    counts = Counter(pair for *_, pairs in links for pair in pairs)
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))
    return [(n_a, n_b, len(g), len(pairs), sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs),
             ";".join("|".join(two) for two in g)) for (n_a, n_b, pairs), g in zip(links, groups, strict=True)]


def test_documents_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_CHARACTERS", 500)
    pick = random.Random(5)
    parts = ["the", "running ", "  ", " é", "日本", "\n", "\t", "1234", "...", "<|endoftext|>", "<s>", "▁", "😀", "ﬁ", "\x00", "</s> "]
    texts = ["".join(pick.choices(parts, k=pick.choice([1, 5, 30]))) for _ in range(150)]
    texts += [None, "", " ", "same words", "same words", "x" * 3000, "▁"]
    rows = [(i or None, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a string, block string").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs, BPE, PIECES).collect()}
    assert found == {i or None: row for i, row in enumerate(brute_force(texts))}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(docs, BPE, PIECES).count() == 0
