import os
from collections import defaultdict

import numpy as np
from corpus_rows import documents, prose
from tokenizers import Tokenizer

import corpus_pipeline


def _junk(i):
    """Made-up page remains."""
    return f"$$ ## {i} || " * 40


def test_each_stage_does_its_work(spark, tmp_path):
    passage = prose(123, 60)
    good = [prose(i, 200) for i in range(60)]
    texts = good + good[:5] + [f"{prose(500 + i, 150)} {passage} {prose(600 + i, 150)}" for i in range(3)] + [_junk(i) for i in range(60)] + [None, ""]
    docs = documents(spark, texts).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1) for i in range(40)] + [(68 + i, 0) for i in range(40)]
    spark.createDataFrame([(*x, 0) for x in labels], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    current, seen = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, str(tmp_path))
        assert current.columns == docs.columns
        seen.append({r["doc_id"]: r["text"] for r in current.collect()})
    assert set(range(68)) <= set(seen[0]) and not set(range(68, 128)) & set(seen[0])
    assert set(range(60)) | {65, 66, 67} <= set(seen[1]) and not set(range(60, 65)) & set(seen[1])
    assert passage in seen[2][65] and passage not in seen[2][66] and passage not in seen[2][67]
    assert all(seen[2][i] == good[i] for i in range(60))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(seen[2])
    assert os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        pieces[r["doc_id"]].append((r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], ids))
    for i, text in seen[2].items():
        assert sum((ids for _, ids in sorted(pieces[i])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        assert [offset for offset, _ in sorted(parts)] == np.cumsum([0, *(len(ids) for _, ids in sorted(parts)[:-1])]).tolist()
