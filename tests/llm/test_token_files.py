"""Token files: exact round trips, random access, odd rows.  All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from reelcount.llm.token_files import read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, start string, n_tokens int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "film", "was", "long,", "Été", "42", "it's", "good!"])
                    for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(9, None), (3, ""), (5, " \n "), (4, prose(0, 60_000)), (None, "no id"), (7, "same"),
             (7, "same"), (7, "other text")] + [(100 - i, prose(i, 5 + i)) for i in range(60)]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


def decoded(df):
    return [(r.start, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in df.collect()]


def test_round_trip(spark, docs, scratch_dir):
    write_token_files(docs, f"{scratch_dir}/ids", PATH)
    got = sorted(decoded(read_token_files(spark, f"{scratch_dir}/ids")), key=lambda r: r[0])
    tokenizer = Tokenizer.from_file(PATH)
    want = [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2])
            for r in docs.collect()]
    assert sorted((r[1:] for r in got), key=str) == sorted(want, key=str)
    assert [r[1] for r in got] == sorted((i for i, _ in want), key=lambda i: (i is not None, i))
    start = 0
    for at, _, ids in got:
        assert at == start
        start += len(ids)


def test_reads_only_the_wanted_documents(spark, docs, scratch_dir):
    write_token_files(docs, f"{scratch_dir}/ids", PATH)
    every = decoded(read_token_files(spark, f"{scratch_dir}/ids"))
    wanted = spark.createDataFrame([(50,), (3,), (-1,)], "doc_id long")
    some = decoded(read_token_files(spark, f"{scratch_dir}/ids", wanted))
    assert sorted(some) == sorted(r for r in every if r[1] in (50, 3))


def test_refuses_an_existing_index_and_a_foreign_dictionary(spark, docs, scratch_dir):
    folder = f"{scratch_dir}/ids"
    write_token_files(docs.limit(3), folder, PATH)
    with pytest.raises(PySparkException):
        write_token_files(docs.limit(3), folder, PATH)
    with open(f"{folder}/dictionary", "wb") as f:
        f.write(b"another")
    with pytest.raises(PySparkException):
        read_token_files(spark, folder).collect()


def test_empty_table(spark, docs, scratch_dir):
    write_token_files(docs.where("false"), f"{scratch_dir}/ids", PATH)
    assert read_token_files(spark, f"{scratch_dir}/ids").collect() == []
