import base64
import os
import random

import pytest
import tiktoken
from corpus_rows import documents, prose
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("reference", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_batches_encode_as_the_reference_tokenizer_does(reference):
    draw = random.Random(5)
    letters = "aaaabeinrstAZ  \n\t'.,09éßøжяא中日本한😀‍́\x00"
    texts = ["".join(draw.choices(letters, k=draw.randrange(60))) for _ in range(3000)] + ["a" * 5000, "ab" * 3000, " " * 999, "", "é" * 777]
    encoded = bpe.load_ranks(RANKS).encode_texts(texts)
    assert [e.tolist() for e in encoded] == [reference.encode_ordinary(t) for t in texts]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(max_size=80), max_size=6))
def test_any_texts_come_back(texts):
    table = bpe.load_ranks(RANKS)
    assert [table.decode_ids(ids).decode() for ids in table.encode_texts(texts)] == texts


def test_columns_take_null_empty_long_and_repeated_texts(spark, reference):
    texts = [None, "", "the same", "the same", prose(1, 60_000), "<|endoftext|>"]
    ids = documents(spark, texts).select("doc_id", bpe.encode("text", RANKS).alias("ids"))
    rows = ids.select("doc_id", "ids", bpe.decode("ids", RANKS).alias("back")).collect()
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == reference.encode_ordinary(text)
        assert bytes(r["back"]).decode() == text
    assert documents(spark, []).select(bpe.encode("text", RANKS)).count() == 0


def test_unknown_ids_are_an_error():
    with pytest.raises(ValueError):
        bpe.load_ranks(RANKS).decode_ids(__import__("numpy").array([60_000]))
