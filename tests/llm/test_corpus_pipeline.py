"""The whole pipeline over a small made-up table."""

import random

import corpus_pipeline


def test_documents_to_tokens(spark, documents, tmp_path):
    draw = random.Random(1)
    text = lambda: " ".join(["the", "and", "of", "to", *(f"word{draw.randrange(5000)}" for _ in range(150))]) + "."
    first, second = text(), text()
    near = first.replace(first.split()[80], "changed")
    rows = [(1, first), (2, first), (3, near), (4, second), (8, text()), (5, None), (6, ""), (9, "too short"), (4, second), (None, text())]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in found}
    # one of the copies 1 to 3, and nothing blank or short
    assert len(kept & {1, 2, 3}) == 1 and kept - {1, 2, 3, None} == {4, 8}
    assert all(r.n_tokens == len(r.ids) > 100 for r in found)
    assert len({r.position for r in found}) == len(found)


def test_no_documents(spark, documents, tmp_path):
    documents([(1, "x")]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
