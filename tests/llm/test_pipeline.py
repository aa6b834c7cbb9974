import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import made_up
from tests.llm.test_text_operators import junk_and_prose


def test_stages_keep_columns_and_take_effect(spark, scratch):
    docs, marks = junk_and_prose(150)
    r = random.Random(9)
    item, passage, base = made_up.sentence(r, 15), made_up.sentence(r, 60), made_up.sentence(r, 150)
    docs += [(1000, made_up.sentence(r, 80) + " " + item), (1001, base), (1002, base), (1003, base + " x")]
    docs += [(1004 + k, made_up.sentence(r, 80) + passage + made_up.sentence(r, 80)) for k in range(2)] + [(None, None), (1010, ""), (1010, "")]
    made_up.documents(spark, docs).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    table = spark.read.parquet(f"{scratch}/documents.parquet")
    left = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, table, scratch).write.parquet(f"{scratch}/{k}")
        columns, table = table.columns, spark.read.parquet(f"{scratch}/{k}")
        assert table.columns == columns
        left.append({x.doc_id: x for x in table.collect()})
    good, single, cut, clean = left
    assert sum(i in good for i, quality, _ in marks if not quality) <= 2
    assert sum(i in good for i, quality, _ in marks if quality) >= 95
    assert {1001, 1002, 1003} <= set(good) and {1001, 1002, 1003} & set(single) == {1001}
    assert passage in single[1004].text and passage not in cut[1004].text and cut[1004].n_chars == len(cut[1004].text)
    assert set(cut) - set(clean) == {1000}
    packed = corpus_pipeline.run(spark, scratch)
    assert {x.doc_id for x in packed.select("doc_id").distinct().collect()} == set(clean)


def test_copies_of_four_fifths_similarity_go(spark, scratch):
    words = [f"w{i}" for i in range(95)]
    changed = [*words[:86], *(f"x{i}" for i in range(9))]
    texts = [(1, " ".join(words)), (2, " ".join(changed))]
    a, b = (made_up.word_shingles(t) for _, t in texts)
    assert 80 * len(a | b) <= 100 * len(a & b) < 85 * len(a | b)
    kept = corpus_pipeline.keep_one_of_each_group(spark, made_up.documents(spark, texts), scratch)
    assert [x.doc_id for x in kept.collect()] == [1]


def test_stages_with_clashing_columns_and_shared_ids(spark, scratch):
    """Columns named like those that the stages use inside, and two texts under one id."""
    r = random.Random(11)
    a, b, item = made_up.sentence(r, 60), made_up.sentence(r, 60), made_up.sentence(r, 12)
    spark.createDataFrame([(1, item), (2, "no")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = [(7, a), (7, b), (7, b), (8, a), (9, b + " end"), (10, item), (11, "say no more"), (None, a)]
    docs = made_up.documents(spark, rows, extra=True).withColumns({"text_hash": F.lit(1), "group": F.lit("g"), "first": F.lit(None).cast("int")})
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    assert one.columns == docs.columns
    assert Counter((x.doc_id, x.text) for x in one.collect()) == Counter([(7, a), (7, b), (10, item), (11, "say no more"), (None, a)])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert Counter(x.doc_id for x in clean.collect()) == Counter(i for i, _ in rows if i != 10)
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).collect()
        assert stage(spark, docs.limit(0), scratch).collect() == []
