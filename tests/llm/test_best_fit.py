import os
from collections import defaultdict

import numpy as np
import pytest
from corpus_rows import documents, prose
from tokenizers import Tokenizer

from panelcast.llm import best_fit

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_go_where_they_leave_least_room():
    draw = np.random.default_rng(2)
    for most in (1, 3, 50):
        open_, sequences, closed = [], best_fit.OpenSequences(100, most), []
        for i, length in enumerate(draw.integers(1, 101, 500).tolist()):
            fitting = [s for s in open_ if 100 - sum(s) >= length]
            expected = []
            if fitting:
                target = max(fitting, key=sum)
            else:
                target = []
                open_.append(target)
            target.append(length)
            if sum(target) == 100:
                open_.remove(target)
                expected.append(sum(target))
            elif len(open_) > most:
                fullest = max((s for s in open_ if s is not target), key=sum)
                open_.remove(fullest)
                expected.append(sum(fullest))
            closed = [sum(s) for s in sequences.place(length, length)]
            assert closed == expected, i
            assert sorted(room for room, _ in sequences.rest()) == sorted(100 - sum(s) for s in open_)


@pytest.mark.parametrize("open_sequences", [2, 1024])
def test_documents_stay_whole_and_sequences_full(spark, open_sequences):
    draw = np.random.default_rng(3)
    texts = [None, "", "short", "short", "<|endoftext|> stays text", "naïve  \n\n café 中文", *(prose(i, n) for i, n in enumerate(draw.integers(1, 1500, 300).tolist()))]
    rows = best_fit.pack_best_fit(documents(spark, texts).repartition(3), TOKENIZER, end_id=0, open_sequences=open_sequences).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist() == ids
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own[:-1])]).tolist()
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // 2048))) and all(r["length"] == 2048 for r in own[1:])
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
        assert sum(n for _, n in places) <= 2048
    least = -(-sum(r["length"] for r in rows) // 2048)
    assert len(sequences) <= (1.01 if open_sequences > 2 else 1.25) * least + 1


def test_no_documents_give_no_sequences(spark):
    assert best_fit.pack_best_fit(documents(spark, []), TOKENIZER, end_id=0).count() == 0
