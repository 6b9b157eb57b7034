"""Pipeline stages on documents with missing and repeated ids.

All texts here are made up for the test, the personal data in them too.
"""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(80))


def test_stages_take_missing_and_repeated_ids(spark):
    texts = [(None, prose(1)), (None, prose(2)), (7, prose(3)), (7, prose(3)),
             (8, prose(4) + " ann@example.org"), (8, prose(5) + " bob@example.org")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in texts], SCHEMA)

    def ids(rows):
        return Counter(r.doc_id for r in rows.collect())

    good = corpus_pipeline.keep_good(spark, docs, "")
    assert good.columns == docs.columns
    assert ids(good) == {None: 2, 7: 2, 8: 2}
    single = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert ids(single) == {None: 2, 7: 1, 8: 2}
    masked = corpus_pipeline.mask_personal_data(spark, docs, "")
    assert ids(masked) == {None: 2, 7: 2, 8: 2}
    assert sorted(r.text for r in masked.where("doc_id = 8").collect()) == sorted(
        [prose(4) + " <EMAIL>", prose(5) + " <EMAIL>"])
    # With one source the mix takes every document once.
    assert ids(corpus_pipeline.mix_sources(spark, docs, "")) == {None: 2, 7: 2, 8: 2}


def test_run_from_files(spark, scratch_dir):
    texts = [prose(i) for i in range(30)] + [prose(3), prose(4) + " end", None, ""]
    rows = [(None if i == 5 else i // 2, t, "en", "ab"[i % 2], 0, "x") for i, t in enumerate(texts)]
    # An extra column with the name of one that a stage computes.
    docs = spark.createDataFrame(rows, SCHEMA + ", taken string").repartition(3)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    ends = Counter(r.sequence_id for r in pieces)
    assert {r.doc_id for r in pieces} == {None, *range(15)} and ends
    read = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    again = [{(r.text, r._row) for r in corpus_pipeline.numbered(read).collect()} for _ in range(2)]
    assert again[0] == again[1] and len({n for _, n in again[0]}) == len(texts)


def test_run_on_an_empty_table(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
