"""Spelling variants against a comparison of all words with all others."""

import random

from tidewater.llm.spellings import spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(words):
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    form = {a: min(found, key=lambda b: (-words[b], b)) for a, found in near.items() if found}
    form = {a: b for a, b in form.items() if words[b] >= 10 * words[a]}
    rows = set()
    for a, n in words.items():
        root = a
        while root in form:
            root = form[root]
        rows.add((a, n, len(near[a]), form.get(a), words.get(form.get(a)), root))
    return rows


def found(spark, words):
    df = spark.createDataFrame([(w, n, "clash") for w, n in words.items()], "word string, n long, near string")
    return {tuple(r) for r in spelling_variants(df).select("word", "n", "n_near", "form", "form_n", "root").collect()}


def test_variants_equal_a_comparison_of_all_words(spark):
    draw = random.Random(3)
    words = {}
    for _ in range(60):
        word = "".join(draw.choice("aabé") for _ in range(draw.randint(4, 11)))
        for _ in range(6):
            words[word] = draw.choice([1, 3, 40, 500, 60_000])
            at, kind = draw.randrange(len(word)), draw.randrange(3)
            word = word[:at] + ["", "b", word[at] + "é"][kind] + word[at + 1 :]
            word = word if len(word) >= 4 else word + "aaaa"
    assert found(spark, words) == expected(words)


def test_roots_are_reached_over_many_forms(spark):
    word, words = "abcdefghijkl", {}
    for i in range(9):
        words[word[:i] + "#" * i + word[i + i :]] = 1
        words[("#" * i) + word[i:]] = 10**i
    assert found(spark, words) == expected(words)
    assert len({root for *_, root in expected(words)}) < len(words)


def test_without_words_there_are_no_rows(spark):
    assert found(spark, {}) == set()
    rows = spark.createDataFrame([(None, 5), ("alone", 1)], "word string, n long")
    assert [r.root for r in spelling_variants(rows).collect()] == ["alone"]
