import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from repairlens.llm.collocations import Summary, map_of, mine_collocations, on_map


def brute_force(docs, least, longest, top, percent=80):
    """Count every phrase in a dictionary."""
    f, n = defaultdict(Counter), Counter()
    for _, text, lang in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall("[^ \t]+", piece))
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f[lang].update(words[i : i + size] for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        often = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        inner = defaultdict(int)
        for p, a in often.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inner[p[i : i + size]] = max(a, inner[p[i : i + size]])
        rows = []
        for p, a in often.items():
            score, _, left, right = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            if 100 * inner[p] < percent * a:
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        rows.sort()
        out += [(lang, k, p.decode(), -a, left, right, n[lang], -s) for k, (s, a, p, left, right) in enumerate(rows[:top], 1)]
    return sorted(out)


def made_up_documents():
    rng = random.Random(5)
    some = ["new", "York", "NEW", "york", "été", "of", "the", "a", "x1", " ", "🙂", "city,", "end.\r\n", "tab\tbed"]
    docs = [(i, " ".join(rng.choices(some, k=rng.choice([0, 3, 40, 400]))), rng.choice(["en", "fr", None, "und"])) for i in range(120)]
    return docs + [(None, None, "en"), (None, "new york", "en"), (None, "new york", "en"), (7, "", "de"), (8, "the new york city " * 3000, "de"), (8, "one", "es")]


@pytest.mark.parametrize(("least", "longest", "top", "part"), [(30, 4, 2000, 1 << 22), (5, 3, 40, 3000), (2, 4, 2000, 20_000)])
def test_same_as_counting_all(spark, least, longest, top, part):
    docs = made_up_documents()
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, n int").repartition(3)
    got = mine_collocations(df, least, longest, top, part_phrases=part).collect()
    assert sorted(map(tuple, got)) == brute_force(docs, least, longest, top)


def test_no_frequent_key_leaves_a_summary():
    rng = np.random.default_rng(2)
    keys = np.concatenate([rng.zipf(1.3, 40_000) % 5000, np.arange(10_000, 50_000)]).astype(np.uint64)
    rng.shuffle(keys)
    for least in (3, 30, 700):
        summary = Summary(len(keys) // least + 1)
        for load in np.array_split(keys, 37):
            summary.merge(*(x.astype(t) for x, t in zip(np.unique(load, return_counts=True), (np.uint64, np.int64), strict=True)))
        found, counts = np.unique(keys, return_counts=True)
        assert len(summary.keys) <= summary.capacity and summary.lost < least
        assert set(found[counts >= least].tolist()) <= set(summary.keys[summary.counts + summary.lost >= least].tolist())


def test_map_holds_every_key(spark):
    keys = np.random.default_rng(3).integers(0, 2**64, 3000, np.uint64)
    bits = map_of(spark.createDataFrame([(x,) for x in keys[:1000].view(np.int64).tolist()], "key long"))
    assert on_map(bits, keys[:1000]).all()
    assert on_map(bits, keys[1000:]).sum() < 10


def test_empty_table(spark):
    df = spark.createDataFrame([(1, None, None)], "doc_id long, text string, lang string")
    assert mine_collocations(df).count() == mine_collocations(df.limit(0)).count() == 0
