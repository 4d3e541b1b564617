"""The pipeline's filters on tables whose ids are repeated, shared or missing."""

from __future__ import annotations

import random

import corpus_pipeline

from .texts import prose, table


def kept(stage, spark, rows, folder=""):
    return sorted(((r["doc_id"], r["text"]) for r in stage(spark, table(spark, rows), folder).collect()), key=repr)


def test_one_row_of_each_group_of_copies_stays(spark):
    rng = random.Random(21)
    a, b, c, d, e = (prose(rng, 60) for _ in range(5))
    rows = [(4, a), (4, a), (4, a)]  # a row loaded three times
    rows += [(None, b), (None, b)]  # copies without an id
    rows += [(9, c), (2, c + " more"), (None, c), (2, c + " more")]  # near copies
    rows += [(9, d)]  # another text under an id whose first text goes
    rows += [(6, e), (5, e), (7, e)]
    want = [(4, a), (None, b), (2, c + " more"), (9, d), (5, e)]
    assert kept(corpus_pipeline.drop_near_duplicates, spark, rows) == sorted(want, key=repr)


def test_only_the_text_with_a_benchmark_item_goes(spark, scratch):
    rng = random.Random(22)
    item, clean, other = (prose(rng, 50) for _ in range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(3, f"{other} {item}"), (3, clean), (None, item), (None, clean)]
    assert kept(corpus_pipeline.drop_contaminated, spark, rows, scratch) == [(3, clean), (None, clean)]


def test_only_the_toxic_text_goes(spark, scratch):
    # "fool" is the insult of this made-up corpus.
    rng = random.Random(23)
    rows = [(i, prose(rng, 40) + (" you fool!" if i % 5 == 0 else "")) for i in range(300)]
    labels = [(i, int(i % 5 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    clean = [(900, prose(rng, 40)), (None, prose(rng, 40))]
    rows += [*clean, (900, "you fool! " + prose(rng, 40)), (None, "you fool! " + prose(rng, 40))]
    want = [r for r in rows[:300] if r[0] % 5] + clean
    assert kept(corpus_pipeline.drop_toxic, spark, rows, scratch) == sorted(want, key=repr)
