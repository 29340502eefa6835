"""The corpus pipeline keeps and drops rows by key and text together. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from tessera.llm import decontaminate, simhash

WORDS = "river stone cloud window garden letter silver morning seven paper winter bridge harbour engine copper valley".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def docs(spark, rows):
    return spark.createDataFrame([(key, text, "en", "made up", len(text or "")) for key, text in rows], SCHEMA)


def left(df):
    return sorted(((row.doc_id, row.text) for row in df.collect()), key=str)


def test_near_copies_with_repeated_and_null_keys(spark):
    a, b, c, d = map(prose, range(4))
    rows = docs(spark, [(1, a), (2, a), (2, b), (None, b), (None, c), (None, c), (None, d), (3, d), (3, d)])
    assert left(simhash.one_of_each(rows)) == sorted([(1, a), (2, b), (None, c), (3, d)], key=str)


def test_leaks_with_repeated_and_null_keys(spark):
    leak = f"{prose(1)} {prose(9, 40)} {prose(2)}"
    benchmark = spark.createDataFrame([(1, prose(9, 40))], "item_id long, text string")
    rows = docs(spark, [(1, leak), (1, prose(3)), (None, leak), (None, prose(4)), (2, None)])
    assert left(decontaminate.without_passages(rows, benchmark)) == sorted([(1, prose(3)), (None, prose(4)), (2, None)], key=str)


def test_a_whole_run_packs_every_clean_text_once(spark, scratch):
    clean = [(i, prose(i)) for i in range(100, 160)]
    clean += [(100, prose(200)), (None, prose(201))]  # other texts under a key that is taken, and under none
    toxic = [(i, f"{prose(i, 20)} you blockhead {prose(i, 20)}") for i in range(300, 360)]
    copies = [(400, prose(100)), (401, prose(101) + " ")]
    leak = [(500, f"{prose(501)} {prose(502, 40)} {prose(503)}")]
    docs(spark, clean + toxic + copies + leak).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(key, int(key >= 300)) for key, _ in clean[1:60] + toxic], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(502, 40))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).toPandas()
    assert sorted(packed["doc_id"].dropna().astype(int)) == sorted(key for key, _ in clean if key is not None)
    assert len(packed) == len(clean) and packed.groupby("sequence_id")["length"].sum().max() <= 1024
