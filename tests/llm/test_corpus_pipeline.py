"""The stages of the corpus pipeline on rows with nulls, repeats and clashing names."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, row int, document string, kept boolean"


def made_up_documents():
    draw = random.Random(8)
    words = ["sun", "moon", "tree", "river", "stone", "cloud", "meadow", "winter", "bread", "lantern"]
    texts = [" ".join(draw.choices(words, k=draw.randint(20, 60))) for _ in range(40)]
    # One number with two different texts, equal rows, a text that differs in white space, a near copy, nulls.
    long = " ".join(draw.choices(words, k=3000))
    return [*enumerate(texts), (3, "another text of number three"), (5, texts[5]), (50, texts[6] + "\n"), (60, None), (61, ""),
            (None, "a text without a number"), (None, "a text without a number"), (70, long), (71, long.replace("sun", "son", 1))]


def table(spark, rows):
    return spark.createDataFrame([(i, text, None, 1, "clash", False) for i, text in rows], DOCUMENTS).repartition(3)


def test_one_row_of_each_group_stays(spark):
    rows = made_up_documents()
    exact = corpus_pipeline.drop_exact_duplicates(spark, table(spark, rows), "")
    assert exact.columns == table(spark, rows).columns
    squeezed = lambda text: "".join((text or "").split())
    kept = [row.text for row in exact.collect()]
    assert sorted(map(squeezed, kept)) == sorted({squeezed(text) for _, text in rows})
    near = [row.text for row in corpus_pipeline.drop_near_duplicates(spark, exact, "").collect()]
    assert len(near) == len(kept) - 1 and "another text of number three" in near and "a text without a number" in near


def test_all_stages_run_on_odd_and_empty_tables(spark, tmp_path):
    rows = made_up_documents()
    labels = [(i, int(i % 2), int("son" in text)) for i, text in rows if i is not None and text]
    for name, documents in (("odd", rows), ("empty", [])):
        folder = str(tmp_path / name)
        table(spark, documents).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        packed = corpus_pipeline.run(spark, folder)
        assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
        assert (packed.count() > 0) == bool(documents)
