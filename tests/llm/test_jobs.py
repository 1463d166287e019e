"""Every column that the corpus jobs return, against plain loops over the same tables."""

import hashlib
import re
from collections import defaultdict
from itertools import groupby
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from repairlens.llm import jobs


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def texts(spark, folder):
    return {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_packed_documents(spark, folder):
    model = Tokenizer.from_file(jobs.tokenizer())
    ids = {key: np.array([*model.encode(text, add_special_tokens=False).ids, 2], "<u4") for key, text in texts(spark, folder).items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in jobs.packed_documents(spark, folder).collect():
        assert row.doc_tokens == len(ids[row.doc_id])
        assert row.ids_crc32 == crc32(ids[row.doc_id][row.start : row.start + row.length].tobytes())
        pieces[row.doc_id].append((row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
    assert pieces.keys() == ids.keys()
    for runs, whole in [*((pieces[key], len(ids[key])) for key in ids), *((runs, None) for runs in sequences.values())]:
        end = 0
        for start, length in sorted(runs):
            assert start == end and length > 0
            end += length
        assert end == whole if whole else end <= 4096


def test_documents_without_repeats(spark, folder):
    seen, expected = {}, []
    for key, text in sorted(texts(spark, folder).items()):
        raw = text.encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 49):
            if seen.setdefault(hash(raw[i : i + 50]), key) != key:
                gone[i : i + 50] = True
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone])
        spans = sum(removed for removed, _ in groupby(gone.tolist()))
        expected.append((key, len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, jobs.documents_without_repeats(spark, folder).collect())) == expected


def test_contaminated_documents(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        own = words(item.text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].add(item.item_id)
    expected = []
    for key, text in sorted(texts(spark, folder).items()):
        own, hit, items = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(own) - size + 1):
                if found := windows.get(tuple(own[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        expected.append((key, len(own), len(hit), len(items), digest, bool(hit)))
    assert sorted(map(tuple, jobs.contaminated_documents(spark, folder).collect())) == expected


def test_document_shards(spark, folder):
    docs, slots = texts(spark, folder), defaultdict(list)
    rows = jobs.document_shards(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        raw = docs[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (len(raw) + 8, crc32(raw), "rows", None)
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(24))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_document_shards_hold_the_texts(spark, folder):
    plan = jobs.document_shards(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    after_the_shuffle = plan.partition("RepartitionByExpression")[0]
    assert "crc32(cast(coalesce(text" in after_the_shuffle


@pytest.mark.parametrize(("job", "parts", "part", "least"), [(jobs.toxicity_scores, 3, 1, 0.7), (jobs.quality_scores, 5, 0, 0.3)])
def test_classifier_decisions(spark, folder, job, parts, part, least):
    rows = job(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts(spark, folder))
    for row in rows:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % parts == part)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= least)
