import os
from collections import defaultdict

import numpy as np
import pytest
from corpus_rows import documents, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_each_id_once(spark):
    texts = [None, "", "short", prose(1, 20_000), "<|endoftext|> stays text", "naïve  \n\n café 中文", "short"]
    rows = documents(spark, texts).select("doc_id", F.explode(packing.tokenised_pieces("text", TOKENIZER, end_id=1)).alias("p")).select("doc_id", "p.*").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist() == ids
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own[:-1])]).tolist()
        assert all(r["length"] <= 2048 and r["doc_tokens"] == len(ids) for r in own)
    assert documents(spark, []).select(F.explode(packing.tokenised_pieces("text", TOKENIZER, 1))).count() == 0


@pytest.mark.parametrize("group_pieces", [50, 1 << 18])
def test_sequences_are_gapless_and_nearly_full(spark, group_pieces):
    draw = np.random.default_rng(1)
    lengths = [n for size in draw.integers(1, 9000, 600).tolist() for n in packing.cut_lengths(size, 2048, 64)]
    pieces = spark.createDataFrame([(i // 3, i % 3, n, "x") for i, n in enumerate(lengths)], "doc_id bigint, start bigint, length int, offset_note string")
    rows = packing.pack_pieces(pieces, group_pieces=group_pieces).collect()
    assert sorted((r["doc_id"] * 3 + r["start"], r["length"]) for r in rows) == list(enumerate(lengths))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    used = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
        used += end
    assert used / (2048 * len(sequences)) > 0.9


def test_no_pieces_give_no_sequences(spark):
    assert packing.pack_pieces(spark.createDataFrame([], "doc_id bigint, start bigint, length int")).count() == 0
