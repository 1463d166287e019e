import random

import corpus_pipeline
from repairlens.llm.spans import cut_spans, text_without


def test_spans_are_cut_at_whole_characters(spark):
    docs = spark.createDataFrame([(1, "aéb", "x"), (2, None, "y"), (3, "abc", "z"), (None, "", "x")], "doc_id long, text string, spans string")
    spans = spark.createDataFrame([(1, [(0, 2)]), (3, [(0, 1), (0, 2)])], "id long, spans array<struct<start:long,end:long>>")
    got = sorted(map(tuple, cut_spans(docs, spans).collect()), key=str)
    assert got == [(1, "éb", "x"), (2, None, "y"), (3, "c", "z"), (None, "", "x")]


def test_spans_are_left_out_of_texts(spark):
    rows = [("aéb cd", [(0, 3), (5, 7)], "b "), ("éaé", [(2, 3)], "éé"), ("abc", [], "abc"), (None, [], None), ("", [], ""), ("ab", [(0, 2)], "")]
    df = spark.createDataFrame([x[:2] for x in rows], "t string, s array<struct<start:long,end:long>>")
    assert [r[0] for r in df.select(text_without("t", "s")).collect()] == [x[2] for x in rows]


def test_stages_take_effect(spark, tmp_path):
    # Invented documents: two near copies, junk, a benchmark passage and a shared passage.
    rng = random.Random(3)
    some = [a + b for a in ("ka", "lo", "mi", "tu", "be", "no") for b in ("na", "re", "sol", "vik", "po", "ga")]
    prose = lambda n: " ".join(rng.choices(some, k=n))
    item, passage = prose(20), prose(30)
    texts = {i: prose(80) for i in range(100)}
    texts |= {i: "### %% " * 60 for i in range(100, 140)}
    texts |= {201: texts[1] + " end", 202: f"{prose(60)} {item} {prose(60)}", 203: f"{prose(50)} {passage} {prose(50)}", 204: f"{prose(50)} {passage} {prose(40)}"}
    rows = [(i, text, "en", "made-up", len(text)) for i, text in texts.items()] + [(205, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i in range(0, 140, 2)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
        left.write.parquet(f"{tmp_path}/{name}")
        left = spark.read.parquet(f"{tmp_path}/{name}")
    got = {r.doc_id: r for r in left.collect()}
    assert set(got) == {*range(100), 202, 203, 204}
    assert item not in got[202].text and passage in got[203].text and passage not in got[204].text
    assert all(got[i].text == texts[i] for i in range(100))
    assert got[202].n_chars == len(got[202].text)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(got)


def test_benchmark_passages_are_cut_in_every_row(spark, tmp_path):
    # Invented documents: one stands there three times, one has no id, and one id has two texts.
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"a {item} b", "en")] * 3 + [(None, f"c {item} d", "en"), (2, f"{item} e", None), (2, "a clean text of the same id", "en"), (3, None, "en")]
    docs = spark.createDataFrame([(*x, None) for x in rows], "doc_id long, text string, lang string, n_chars int")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert left.schema == docs.schema
    cut = [(i, text and text.replace(item, ""), lang) for i, text, lang in rows]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(((*x, x[1] and len(x[1])) for x in cut), key=str)


def test_copies_are_dropped_row_by_row(spark, tmp_path):
    # Invented documents: one repeated under its own id, one id with a near copy and a clean text, and two without an id.
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80))
    one, two, three, four = (prose() for _ in range(4))
    rows = [(1, one)] * 3 + [(2, one + " end"), (2, two), (3, three), (None, three), (None, four), (None, four), (4, None), (4, None)]
    docs = spark.createDataFrame([(*x, "en", 0) for x in rows], "doc_id long, text string, lang string, n_chars int")
    left = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
    assert left.schema == docs.schema
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted([(1, one), (2, two), (3, three), (None, four), (4, None)], key=str)


def test_texts_of_one_id_are_cut_by_themselves(spark, tmp_path):
    # Invented documents: only one text of id 2 holds a passage of document 1, and one without an id repeats the other.
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage, clean = prose(100), prose(300)
    rows = [(1, f"1{passage}1"), (2, f"2{passage}2"), (2, clean), (None, f"3{clean}3")]
    docs = spark.createDataFrame([(*x, "en", 0) for x in rows], "doc_id long, text string, lang string, n_chars int")
    got = {(r.doc_id, r.text) for r in corpus_pipeline.without_repeats(spark, docs, str(tmp_path)).collect()}
    assert got == {(1, f"1{passage}1"), (2, "22"), (2, clean), (None, "33")}


def test_any_further_columns_survive(spark, tmp_path):
    # Invented documents with columns that stages use as names for their own.
    rng = random.Random(10)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    one, item = prose(), "one two three four five six seven eight nine ten eleven"
    rows = [(1, one), (2, one + " end"), (3, f"{prose()} {one[50:200]} {item}"), (4, ""), (5, None), (None, prose()), (6, " \n")]
    names = ["id", "_key", "spans", "carried", "_row", "_id", "_spans", "a.b"]
    fields = ", ".join(["doc_id long, text string, n_chars int", *(f"`{x}` string" for x in names)])
    docs = spark.createDataFrame([(i, text, 0, *(f"{x} of {i}" for x in names)) for i, text in rows], fields)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    written = {i for i, text in rows if text and text.strip()}
    left = {"quality": written, "near duplicates": {i for i, _ in rows} - {2}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, str(tmp_path))
        assert got.schema == docs.schema, name
        got = {r.doc_id: r for r in got.collect()}
        assert set(got) == left.get(name, {i for i, _ in rows}), name
        assert all(r[x] == f"{x} of {i}" for i, r in got.items() for x in names), name
    pieces = corpus_pipeline.packed(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id: r.doc_tokens for r in pieces if r.doc_id in (4, 5)} == {4: 1, 5: 1}
