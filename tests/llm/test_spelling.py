"""Spelling variants against a comparison of all words with each other, on texts made up for the tests."""

import random
from collections import Counter

import pytest

from tidemark.llm import common, spelling


@pytest.fixture(scope="module")
def session(spark):
    return common.prepare(spark)


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[same:] == b[same + 1:])


def test_variants_equal_a_comparison_of_all_words(session):
    random.seed(3)
    words = ["".join(random.choices("aabné", k=random.randint(3, 8))) for _ in range(500)]
    # Chains of forms, ties of equal counts, runs of one letter and repeated rows.
    words += ["colour"] * 40 + ["color"] * 20 + ["colr"] * 5 + ["colors"] * 8 + ["colorsx"] * 3 + ["aaaaa"] * 4 + ["aaaaaa"] * 9 + ["aaaaaé"] * 9
    texts = [" ".join(random.choices(words, k=90)) + "\nÉcole, DON'T 3rd" for _ in range(60)] + ["", None, " \n", "word" * 9000]
    frame = session.createDataFrame([(t, "x", 1) for t in texts] + [(texts[0], None, None)], "text string, word string, n int").repartition(3)

    counts = Counter()
    for text in texts + texts[:1]:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        counts.update("".join(c if "a" <= c <= "z" or "À" <= c <= "ÿ" else " " for c in lowered).split())
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    forms, expected = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_letter_apart(word, other))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        forms[word] = form
        expected[word] = (form, n, len(near), counts[form] if form else None)
    found = {r.word: r for r in spelling.spelling_variants(frame).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in found.items()} == expected
    for word, row in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert row.root == root
    assert sum(f is not None for f in forms.values()) > 20


def test_no_words(session):
    frame = session.createDataFrame([(None,), ("",), ("a few 123",)], "text string")
    assert spelling.spelling_variants(frame).collect() == spelling.spelling_variants(frame.limit(0)).collect() == []
