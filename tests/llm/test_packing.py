"""Packing against a plain best fit, piece by piece, and against the tokenizer itself."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from budgetlens.llm.packing import pack_documents, plan_sequences

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def one_by_one(lengths, room, weights):
    """Contents of the sequences when every piece is placed for itself, longest first."""
    sequences = []
    for length in sorted(lengths, reverse=True):
        need = np.array([length, 1, length ** 2], float)
        best = min((s for s in sequences if (s["left"] >= need).all()), default=None,
                   key=lambda s: (((s["left"] - need) / room) ** 2) @ np.array(weights))
        if best is None:
            best = {"left": np.maximum(np.array(room, float), need), "has": []}
            sequences.append(best)
        best["left"] = best["left"] - need
        best["has"].append(length)
    return Counter(tuple(s["has"]) for s in sequences)


@pytest.mark.parametrize("seed", range(12))
@pytest.mark.parametrize("limits", [(100, 10 ** 4), (3, 10 ** 4), (100, 2500)])
def test_plan_equals_placing_one_by_one(seed, limits):
    pick = random.Random(seed)
    lengths = [min(100, int(pick.lognormvariate(3, 1)) + 1) for _ in range(pick.choice([0, 1, 40, 300]))]
    # Weights without ties between different left-over rooms.
    weights = (1.0, 0.0137, 0.0071)
    found = defaultdict(list)
    for length, first, end, sequence, each, offset in plan_sequences(Counter(lengths), 100, *limits, weights):
        for rank in range(first, end):
            at = sequence + (rank - first) // each
            assert sum(found[at]) == offset + (rank - first) % each * length
            found[at].append(length)
    assert Counter(map(tuple, found.values())) == one_by_one(lengths, (100, *limits), weights)


def test_pieces_fill_sequences_without_gaps(spark):
    pick = random.Random(3)
    texts = [" ".join(pick.choices(["alpha", "be", "c", "délta"], k=pick.choice([0, 3, 20, 90]))) for _ in range(200)]
    texts += [None, "", "same text"] + ["same text"] * 40 + ["long " * 500]
    rows = [(i or None, t, "x", 1) for i, t in enumerate(texts)] + [(5, texts[5], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string, task int").repartition(5)
    found = pack_documents(docs, BPE, end_id=0, max_tokens=64).collect()

    plain, whole = Tokenizer.from_file(BPE), defaultdict(list)
    sequences = defaultdict(list)
    for r in sorted(found, key=lambda r: r.piece):
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id != 5:
            assert r.start == len(whole[r.doc_id])
            assert r.piece == 0 or r.length == 64
            whole[r.doc_id] += ids
    assert whole == {i: [*plain.encode(t or "").ids, 0] for i, t, *_ in rows if i != 5}
    assert sum(r.doc_id == 5 for r in found) >= 2
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 64 + 1


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), BPE, 0).count() == 0
