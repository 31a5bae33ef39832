import random

import pytest

import corpus_pipeline

ITEM = " ".join(f"q{i * i % 97}" for i in range(40))


@pytest.fixture
def corpus(spark, tmp_path):
    """Runs the pipeline on (doc_id, text) rows; returns the doc_id and number of pieces of what is left."""

    def run(rows):
        docs = [(i, text, "en", "web", len(text or ""), "x", "y") for i, text in rows]
        names = "doc_id long, text string, lang string, source string, n_chars long, row_key string, row_hash string"
        spark.createDataFrame(docs, names).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        left = corpus_pipeline.run(spark, str(tmp_path)).collect()
        return sorted(((r.doc_id, r.n_pieces) for r in left), key=str)

    return run


def ids(found):
    assert all(n > 50 for _, n in found)
    return [i for i, _ in found]


def texts(n):
    draw = random.Random(8)
    return [" ".join(f"w{draw.randrange(3000)}" for _ in range(80)) for _ in range(n)]


def test_repeated_rows_stay_once_and_shared_ids_keep_all_texts(corpus):
    a, b, c, d = texts(4)
    assert ids(corpus([(1, a), (1, a), (2, b), (2, c), (2, c), (3, d), (4, d)])) == [1, 2, 2, 3]


def test_rows_without_an_id_are_judged_like_others(corpus):
    a, b, c = texts(3)
    assert ids(corpus([(None, a), (None, b), (None, b), (None, "too short"), (5, c)])) == [5, None, None]


def test_each_stage_takes_what_it_should(corpus):
    a, b, c, d, e = texts(5)
    poor, near, leak = "to be or not " * 40, a.replace("w1", "v1", 1), f"{d} {ITEM.replace('q1 ', 'changed ')}"
    found = dict(corpus([(1, a), (2, poor), (3, near), (4, f"{b} {c}"), (5, f"{e} {c}"), (6, leak), (7, None), (8, "")]))
    assert found.keys() == {1, 4, 5}
    assert found[5] < 0.6 * found[4]  # the second half stood in document 4 before


def test_no_documents(corpus):
    assert corpus([]) == []
