"""The pipeline's stages on small rows. All texts are made up for the tests."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed, n=120):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(n))


def test_one_row_stays_of_each_group_of_near_duplicates(spark):
    first, second, third, fourth = map(_prose, range(4))
    rows = [(1, first), (1, first), (2, first), (None, first),  # one text, rows that repeat, a missing id
            (2, second), (3, third), (None, fourth), (None, fourth), (9, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert found == sorted([(1, first), (2, second), (3, third), (None, fourth), (8, "")], key=str)


def test_stages_keep_distinct_documents_and_pack_them_whole(spark):
    texts = [_prose(i) for i in range(10, 30)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[1:]:
        before, docs = docs, stage(spark, docs, "")
        if name != "packing":
            assert docs.columns == before.columns and docs.count() == len(texts)
    pieces = docs.collect()
    assert {p.doc_id for p in pieces} == set(range(len(texts)))
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())
