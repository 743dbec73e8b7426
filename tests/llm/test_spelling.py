"""Spelling variants against comparing all pairs of words."""

import random
import re
from collections import Counter

import pytest

from budgetlens.llm.spelling import cheapest_pivots, spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def brute_force(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if c >= 2 and len(w) >= 7}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 10 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def misspelled(pick, word):
    """A made-up slip: one letter dropped, doubled or replaced."""
    at = pick.randrange(len(word))
    return word[:at] + pick.choice(["", word[at] * 2, pick.choice("aeé")]) + word[at + 1:]


@pytest.mark.parametrize("letters", ["ab", "abcdé", "abcdefghijklmnÿ÷Éo"])
def test_variants_equal_comparing_all_pairs(spark, letters):
    pick = random.Random(len(letters))
    base = ["".join(pick.choices(letters, k=pick.choice([6, 7, 8, 9, 12]))) for _ in range(60)]
    once = [misspelled(pick, w) for w in base for _ in range(4)]
    twice = [misspelled(pick, w) for w in once if w]
    found = [w for words, n in ((base, 230), (once, 21), (twice, 2)) for w in words for _ in range(n)]
    pick.shuffle(found)
    texts = [" ".join(found[i:i + 500]) for i in range(0, len(found), 500)]
    texts += [None, "", "  ", "Ab1" * 30, "x" * 9000, "x" * 9000, "x" * 9001 + "," + "x" * 9001, "ABCDEFG abcdefg ÉÉÉÉÉÉÉ ééééééé"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    rows = [tuple(r) for r in spelling_variants(docs.repartition(4)).collect()]
    wanted = brute_force(texts)
    assert len(rows) == len(wanted) and {*rows} == wanted
    assert any(form and root != form for _, form, root, *_ in wanted)


def test_pivots_are_the_rarest_that_do_not_overlap():
    pick = random.Random(1)
    for _ in range(300):
        cost = [pick.randrange(20) for _ in range(12)]
        grams = [(p, pick.randrange(12)) for p in pick.sample(range(9), pick.choice([3, 4, 6]))]
        found = cheapest_pivots(grams, cost)
        assert abs(found[0][0] - found[1][0]) >= 2
        assert sum(cost[r] for _, r in found) == min(
            cost[r] + cost[s] for p, r in grams for q, s in grams if q - p >= 2)


def test_no_documents(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
