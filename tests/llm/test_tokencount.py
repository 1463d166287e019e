import os

from hypothesis import given, settings
from hypothesis import strategies as st

from repairlens.llm.tokencount import WORD_START, LongestMatch, automaton, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def greedy(word, pieces):
    """Cut off the longest piece again and again; a character without a piece counts as its bytes."""
    text, total = (WORD_START if any(p[0] == WORD_START for p in pieces) else "") + word, 0
    while text:
        length = max((n for n in range(1, len(text) + 1) if text[:n] in pieces), default=0)
        total += 1 if length else len(text[0].encode())
        text = text[length or 1 :]
    return total


@settings(max_examples=500, deadline=None)
@given(st.sets(st.text("ab", min_size=1, max_size=6), max_size=12), st.booleans(), st.text("abcé", max_size=14))
def test_counts_equal_greedy_cutting(pieces, with_start, word):
    pieces |= {WORD_START, WORD_START + "ab"} if with_start else set()
    assert LongestMatch(pieces).count(word) == greedy(word, pieces)


def test_whole_texts(spark):
    made_up = [(1, "Thinking  of\tunbelievable cafés 日本 \U0001f600!"), (2, None), (2, ""), (None, "a" * 3000), (4, "the " * 50_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in made_up], "doc_id long, text string, n_words string")
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=PATH)
    pieces = {model.id_to_piece(i) for i in range(3, model.get_piece_size()) if not model.is_byte(i)}
    key = lambda r: (str(r[0]), r[1], r[2])
    want = [(i, len((t or "").split()), sum(greedy(w, pieces) for w in (t or "").split())) for i, t in made_up[:4]]
    want.append((4, 50_000, 50_000 * automaton(PATH)[0].count("the")))
    assert sorted(map(tuple, count_tokens(docs, PATH).collect()), key=key) == sorted(want, key=key)
    assert count_tokens(docs.limit(0), PATH).count() == 0
