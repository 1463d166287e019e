import random
from collections import Counter

import pytest

from repairlens.llm.spelling import count_words, group_spellings


def one_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return any(a[start + i :] == b[start + j :] for i, j in ((1, 1), (0, 1), (1, 0)))


def brute_force(words, times):
    """Compare all pairs of words."""
    out, forms = {}, {}
    for word, n in words.items():
        near = [(-words[x], x) for x in words if one_apart(word, x)]
        most = min(near, default=(0, None))
        forms[word] = most[1] if near and -most[0] >= times * n else None
        out[word] = n, len(near), -most[0] if forms[word] else None
    rows = []
    for word, (n, n_near, form_n) in out.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, n_near, form_n))
    return sorted(rows)


def made_up_words():
    rng = random.Random(3)
    words = {}
    for _ in range(60):
        word = "".join(rng.choices("abcé", k=rng.choice([4, 5, 7, 9, 14, 40])))
        for n in (5000, 300, 20, 2, 2):
            words[word] = n + rng.randrange(3)
            i, way = rng.randrange(len(word) + 1), rng.randrange(3)
            word = word[:i] + ("" if way == 0 else rng.choice("abcé")) + word[i + (way != 1) :]
            if len(word) < 4:
                break
    return words | {"aaaa": 4, "aaaaa": 40, "aaaaaa": 400, "bbbbbbb": 1, "z" * 3000: 50, "z" * 1500 + "y" + "z" * 1499: 2, "zyx" * 900: 2}


@pytest.mark.parametrize("times", [2, 10])
def test_same_as_all_pairs(spark, times):
    words = made_up_words()
    df = spark.createDataFrame([(*x, "x") for x in words.items()], "word string, n long, near string")
    got = sorted(map(tuple, group_spellings(df, times=times).collect()))
    assert got == brute_force({x: n for x, n in words.items() if n >= 2}, times)
    assert any(r[2] not in (r[0], r[1]) for r in got)  # some forms have forms


def test_words_of_texts(spark):
    texts = ["Señores SEÑORES señores", None, "", "abcdefg1abcdefgh É", "repeated", "repeated", "x" * 100_000]
    df = spark.createDataFrame([(x, 1) for x in texts], "text string, word int")
    got = {r.word: r.n for r in count_words(df).collect()}
    assert got == Counter({"señores": 2, "seÑores": 1, "abcdefg": 1, "abcdefgh": 1, "repeated": 2, "x" * 100_000: 1})


def test_odd_rows_and_empty_table(spark):
    df = spark.createDataFrame([("word", 1), ("word", 1), (None, 9), ("", 9), ("cat", 9), ("words", None), ("sword", 30)], "word string, n long")
    got = sorted(map(tuple, group_spellings(df).collect()))
    assert got == [("sword", None, "sword", 30, 1, None), ("word", "sword", "sword", 2, 1, 30)]
    assert group_spellings(df.limit(0)).count() == 0
