"""Corpus operators against brute force on small made-up texts."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from budgetlens import session
from budgetlens.llm import (context_tree, exact_dedup, fingerprints, line_dedup, mixing, near_dedup, pieces, span_dedup,
                            toxicity)

SCHEMA = "doc_id long, text string, tag string, `set` int, removed string"


def words(seed, n):
    """Made-up words, different for every seed."""
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(n)]


def frame(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 1, None) for r in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, "  \n\n "), (4, "One."), (4, "One."), (None, "No id here."), (None, None), (5, "y" * 50000),
       (6, " ".join(words(1, 3000)))]


def labels(spark, kind="toxic int"):
    return spark.createDataFrame([(1, None), (None, None), (77, None)], f"doc_id long, {kind}")


OPERATORS = {
    "exact": (lambda s, d: exact_dedup.exact_groups(d), 7),
    "near": (lambda s, d: near_dedup.near_groups(d), 8),
    "lines": (lambda s, d: line_dedup.drop_repeated_lines(d), 9),
    "spans": (lambda s, d: span_dedup.drop_repeated_passages(d), 9),
    "fingerprints": (lambda s, d: fingerprints.edited_versions(d), 9),
    "language": (lambda s, d: context_tree.language_model_scores(d, d["doc_id"] > 2), 9),
    "toxicity": (lambda s, d: toxicity.toxicity(d, labels(s)), 9),
    "mixing": (lambda s, d: mixing.mixing_rates(d, labels(s, "domain string"), {"a": 1.0, "b": 2.0}), 9),
    "pieces": (lambda s, d: pieces.encode_pieces(d, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), 9),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    run, _ = OPERATORS[name]
    assert run(spark, frame(spark, []).limit(0)).count() == 0
    found = run(spark, frame(spark, ODD)).collect()
    # Operators on groups take repeated rows as one document.
    assert {r.doc_id for r in found} == {1, 2, 3, 4, 5, 6, None}
    assert len(found) == len(ODD) or name in ("exact", "near") and len(found) == len(ODD) - 1


def test_exact_groups(spark):
    texts = ["a b", "a\t\n b", "A b", "", None, " ", "a b", "é", "é"]
    rows = list(enumerate(texts))
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for capacity in (1, 100):
        found = {r.doc_id: r for r in exact_dedup.exact_groups(frame(spark, rows), capacity=capacity).collect()}
        for i, t in enumerate(normal):
            assert (found[i].keep_id, found[i].group_size, found[i].text_sha256) == \
                (normal.index(t), normal.count(t), hashlib.sha256(t.encode()).hexdigest())
            assert found[i].kept == (normal.index(t) == i)


def test_near_groups(spark):
    rows = []
    for group in range(12):
        base = words(group, 120)
        for copy in range(5):
            edited = list(base)
            if copy:
                edited[10 * copy] = f"new{copy}"
            rows.append((100 * group + copy, " ".join(edited)))
        # Half of it is new, so it is no near copy.
        rows.append((100 * group + 50, " ".join(base[:60] + words(1000 + group, 60))))
    found = {r.doc_id: r.class_id for r in near_dedup.near_groups(frame(spark, rows)).collect()}
    assert found == {i: i if i % 100 == 50 else i // 100 * 100 for i, _ in rows}


def test_classes_of_chained_sets(spark):
    """In one bucket, each set is similar to the next one of its chain alone."""
    chains, length = 3, 100
    sets = [np.arange(100_000 * c + 10 * k, 100_000 * c + 10 * k + 100) for c in range(chains) for k in range(length)]
    marks = near_dedup.parities(np.repeat(np.arange(len(sets)), 100), near_dedup.mix(np.concatenate(sets).astype(np.uint64)),
                                len(sets))
    held = spark.createDataFrame([(i, x.tolist(), m.tolist()) for i, (x, m) in enumerate(zip(sets, marks, strict=True))],
                                 "`set` long, elements array<int>, parities array<long>")
    members = held.selectExpr("1L AS bucket", "`set`", "hash(`set`) AS rank")
    found = {r.node: r.root for r in near_dedup.classes_of(members, held).collect()}
    assert {i: found.get(i, i) for i in range(len(sets))} == {i: i // length * length for i in range(len(sets))}


def test_versions_around_the_similarity_are_rarely_paired(spark, monkeypatch):
    """Many versions of one text, about half of them too far from it, and some close to a version only."""
    pick, base = random.Random(2), np.arange(1500)
    fresh = iter(range(2000, 1_000_000))

    def edited(elements, times):
        out = elements.copy()
        for k in (pick.randrange(0, 1450) for _ in range(times)):
            out[k:k + 50] = [next(fresh) for _ in range(50)]
        return out

    sets = [base, *(edited(base, pick.randrange(1, 8)) for _ in range(200))]
    sets += [edited(sets[pick.randrange(1, 200)], 1) for _ in range(20)]
    marks = near_dedup.parities(np.repeat(np.arange(len(sets)), 1500), near_dedup.mix(np.concatenate(sets).astype(np.uint64)),
                                len(sets))
    held = spark.createDataFrame([(i, x.tolist(), m.tolist()) for i, (x, m) in enumerate(zip(sets, marks, strict=True))],
                                 "`set` long, elements array<int>, parities array<long>")
    compared, write = [], near_dedup.materialize

    def counted(df, label):
        out = write(df, label)
        compared.extend([out.count()] if label == "open-pairs" else [])
        return out

    monkeypatch.setattr(near_dedup, "materialize", counted)
    members = held.selectExpr("explode(array(1L, 2L)) AS bucket", "`set`", "-`set` AS rank")
    found = {r.node: r.root for r in near_dedup.classes_of(members, held).collect()}
    root = list(range(len(sets)))
    held_by = [set(x.tolist()) for x in sets]
    for i, x in enumerate(held_by):
        for j, y in enumerate(held_by[:i]):
            if root[i] != root[j] and len(x & y) / len(x | y) >= 0.8:
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    assert {i: found.get(i, i) for i in range(len(sets))} == dict(enumerate(root))
    assert len(set(root)) > 50 and sum(compared) < 8 * len(sets), sum(compared)


def jaccard(a, b):
    a, b = set(a.lower().split()), set(b.lower().split())
    return len(a & b) / len(a | b)


def test_repeated_lines(spark):
    pick, rows = random.Random(3), []
    for i in range(60):
        lines = []
        for _ in range(4):
            line = words(pick.randrange(40), 12)
            if pick.random() < 0.5:
                line[pick.randrange(12)] = pick.choice(["new", "other"])
            lines.append(" ".join(line))
        rows.append((i, "\n".join([*lines, "short line"])))
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(frame(spark, rows)).collect()}
    kept, seen = [], []
    for i, text in rows:
        lines = text.split("\n")
        assert found[i].text == "\n".join(x for j, x in enumerate(lines) if j not in found[i].removed)
        for j, line in enumerate(lines[:-1]):
            if j in found[i].removed:
                assert any(jaccard(line, x) >= 0.8 for x in seen)
            else:
                assert all(jaccard(line, x) < 0.8 for x in kept)
                kept.append(line)
            seen.append(line)
        assert (4 in found[i].removed) == (i > 0)


def test_repeated_short_lines(spark):
    lines = ["All rights reserved.", "", "one two three four", "reserved. all rights", "one two three four five",
             "one two three", "Menu", "one two", " ", "menu menu", "All rights reserved.", "", "-"]
    found = line_dedup.drop_repeated_lines(frame(spark, [(1, "\n".join(lines)), (2, "Menu\n\nown")])).collect()
    assert {r.doc_id: r.removed for r in found} == {1: [3, 4, 9, 10], 2: [0]}


def test_lines_like_a_removed_line(spark):
    """Versions of versions of one line go as well, however many share its words."""
    pick, base = random.Random(8), words(8, 20)
    fresh = iter(words(9, 2000))

    def edited(line):
        line = list(line)
        for k in pick.sample(range(20), 2):
            line[k] = next(fresh)
        return line

    versions = [edited(base) for _ in range(150)]
    lines = [" ".join(x) for x in [base, *versions, *[edited(pick.choice(versions)) for _ in range(250)]]]
    pick.shuffle(lines)
    found = {r.doc_id: r.removed for r in line_dedup.drop_repeated_lines(frame(spark, list(enumerate(lines)))).collect()}
    assert found == {i: [0] if any(jaccard(x, y) >= 0.8 for y in lines[:i]) else [] for i, x in enumerate(lines)}


def test_long_lines_with_few_common_words_are_not_read(spark, monkeypatch):
    written, write = {}, line_dedup.materialize

    def counted(df, label):
        out = write(df, label)
        written[label] = max(written.get(label, 0), out.count())
        return out

    monkeypatch.setattr(line_dedup, "materialize", counted)
    pick, pool = random.Random(4), [f"w{i}" for i in range(600)]
    rows = [(i, " ".join(pick.sample(pool, 150))) for i in range(30)]
    assert line_dedup.repeated_lines(frame(spark, rows)).count() == 0
    assert written["distinct-lines"] == 30 and written["line-pairs"] == 0


def test_line_dedup_leaves_only_its_last_table(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "checkpoint_dir", lambda _: str(tmp_path))
    found = line_dedup.repeated_lines(frame(spark, [(1, "one line\nown"), (2, "one line")]))
    assert [x.rpartition("-")[0] for x in os.listdir(tmp_path / "stages")] == ["gone-lines"]
    assert [(r.doc_id, r.removed) for r in found.collect()] == [(2, [0])]


def test_repeated_passages(spark):
    passage = " ".join(w + "." * (k % 9 == 8) for k, w in enumerate(words(5, 63)))
    own = [" ".join(words(50 + i, 30)) + ". " for i in range(4)]
    rows = [(i, own[i] + "And so " + passage + " Then " + own[i][::-1]) for i in range(3)] + [(3, own[3])]
    found = {r.doc_id: r for r in span_dedup.drop_repeated_passages(frame(spark, rows)).collect()}
    assert found[0].text == rows[0][1] and found[3].text == rows[3][1] and not found[0].removed
    for i in (1, 2):
        assert found[i].first_ids == [0] and own[i] in found[i].text and own[i][::-1].strip(' .') in found[i].text
        assert len(found[i].text) < len(rows[i][1]) - 0.7 * len(passage)


@pytest.mark.parametrize("sizes", [(25, 5), (15, 10, 5), (10, 5, 10), (3, 21, 4, 4, 4), (20,), (8, 11)])
def test_repeated_passages_go_whole(spark, sizes):
    passage = "".join(" ".join(words(70 + k, n)) + ". " for k, n in enumerate(sizes))
    own = [" ".join(words(80 + i, 12)) + ". " for i in range(4)]
    rows = [(0, own[0] + passage + own[1]), (1, own[2] + passage + own[3])]
    found = {r.doc_id: r.text for r in span_dedup.drop_repeated_passages(frame(spark, rows)).collect()}
    assert found == {0: rows[0][1], 1: own[2] + own[3] if sum(sizes) >= 20 else rows[1][1]}


def test_likeness_of_versions(spark):
    rows = [(i, "\n".join(" ".join(words(40 * i + k, 9)) for k in range(30))) for i in range(20)] + [(20, "one"), (21, "one")]
    found = {r.doc_id: r for r in fingerprints.edited_versions(frame(spark, rows)).collect()}
    texts = dict(rows)
    for i, text in texts.items():
        other, k = texts[i - 1 if i else 21], len(text) // 3
        edited = text[:len(text) - k] + other[:k]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b, c = (set(t.split("\n")) for t in (text, edited, other))
        assert found[i].near_edited == pytest.approx(len(a & b) / len(a | b))
        assert found[i].near_next == pytest.approx(len(a & c) / len(a | c))
    assert found[20].fingerprint == found[21].fingerprint != found[0].fingerprint


def test_language_scores_are_probabilities(spark):
    train = [(i, " ".join(words(i % 4, 30))) for i in range(40)]
    probe = [(100 + b, chr(b)) for b in range(33, 127) if not 65 <= b <= 90]
    docs = frame(spark, train + probe + [(300, " ".join(words(2, 30))), (301, " ".join(words(99, 30)))])
    found = {r.doc_id: r for r in context_tree.language_model_scores(docs, docs["doc_id"] < 100).collect()}
    assert sum(10 ** found[i].score for i, _ in probe) < 1
    assert found[300].score > found[301].score / 2 and found[300].n_known == 31 and found[301].n_known == 1
    assert found[0].train_tokens == 40 * 31


def test_language_model_leaves_only_its_last_table(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "checkpoint_dir", lambda _: str(tmp_path))
    docs = spark.createDataFrame([(1, "a rose is a rose"), (2, "a rose")], "doc_id long, text string")
    found = context_tree.language_model_scores(docs, docs["doc_id"] == 1)
    assert len(os.listdir(tmp_path / "stages")) == 1
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in found.collect()} == {1: (6, 6), 2: (3, 3)}


def test_toxicity_finds_misspelled_terms(spark):
    # Made-up abuse with invented insults.
    rows = [(i, " ".join(words(i, 40) + (["you", "grobnik", "and", "snarfel"] if i % 4 == 0 else []))) for i in range(200)]
    more = [(900, "you are a grobnjk"), (901, "you GROBNIKS"), (902, "what a fine day"), (903, 'he said "grobnik" to her')]
    marked = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity(frame(spark, rows + more), marked).collect()}
    assert all(found[i].predicted == (i % 4 == 0) for i in range(200))
    assert found[900].misspelled == 1 and found[901].abuse == 1 and found[903].quoted == 1
    assert found[901].score > found[903].score and found[900].score > found[902].score


def test_mixing_meets_its_targets(spark):
    rows = [(i, " ".join(words(i, 30)) if i % 5 else "!!! ".join(w.upper() for w in words(i, 30))) for i in range(300)]
    marked = spark.createDataFrame([(i, "calm" if i % 5 else "loud") for i in range(200)], "doc_id long, domain string")
    found = mixing.mixing_rates(frame(spark, rows), marked, {"calm": 0.6, "loud": 0.4}).collect()
    total = sum(r.n_words * r.rate * r.posterior[1] for r in found)
    assert total / sum(r.n_words for r in found) == pytest.approx(0.4, abs=1e-3) and min(r.rate for r in found) >= 0
