"""Stages of the corpus pipeline over rows with repeated and null ids."""

import corpus_pipeline

DOCS = "doc_id BIGINT, text STRING, lang STRING"


def _text(name):
    return " ".join(f"{name}{i}" for i in range(30))


def test_one_row_of_each_group_of_copies_stays(spark):
    rows = [(1, _text("a"), "en"), (1, _text("a"), "en"), (1, _text("b"), "en"), (2, _text("a"), "en"), (None, _text("b"), "en"),
            (None, _text("c"), "en"), (None, _text("c"), "en"), (3, _text("d"), None), (4, None, "en")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({rows[0], rows[2], rows[5], rows[7], rows[8]}, key=str)


def test_only_rows_with_a_passage_are_dropped(spark, scratch):
    spark.createDataFrame([(1, _text("a"))], "item_id INT, text STRING").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, _text("a"), "en"), (1, _text("b"), "en"), (None, _text("a"), "en"), (None, _text("c"), "en")]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, DOCS), scratch)
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[3]}


def test_documents_without_any_label_stay(spark):
    rows = [(1, "some words", None), (2, "1 + 1", None), (3, None, None), (4, "слова", None)]
    kept = corpus_pipeline.keep_identified_languages(spark, spark.createDataFrame(rows, DOCS), "")
    assert {r.doc_id for r in kept.collect()} == {1, 4}


def test_missing_languages_are_named(spark):
    rows = [(i, "the cat and the dog are in the house", "en") for i in range(20)] + [
        (i, "der Hund und die Katze sind nicht im Haus", "de") for i in range(20, 40)]
    rows += [(50, "the dog and the house", None), (51, "die Katze und der Hund", None), (52, "12 + 3", "en"), (53, None, "en")]
    kept = corpus_pipeline.keep_identified_languages(spark, spark.createDataFrame(rows, DOCS), "")
    found = {r.doc_id: r.lang for r in kept.collect()}
    assert found == {r[0]: r[2] for r in rows[:40]} | {50: "en", 51: "de"}


def test_all_stages_in_turn_keep_columns_of_any_name(spark, scratch):
    """The first four stages over odd rows and over none return the columns of their input."""
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, row_key STRING, row INT, repeats INT, target STRING"
    spark.createDataFrame([(1, _text("bench"))], "item_id INT, text STRING").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(i, _text(f"w{i} x"), "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, "k", 7, None, "t") for i in range(40)]
    rows += [(90, None, None, None, None, None, None, None), (91, _text("bench"), "en", "s1", "k", 7, 3, "t"), (92, rows[1][1], "en", "s1", "k", 7, 3, "t")]
    for given in (rows, []):
        docs = spark.createDataFrame(given, schema)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, scratch)
            assert kept.columns == docs.columns
            docs = spark.createDataFrame(kept.collect(), schema)
        left = docs.collect()
        assert not {90, 91, 92} & {r.doc_id for r in left} and {(r.row_key, r.row, r.target) for r in left} <= {("k", 7, "t")}
        assert (len(left) > 20) == bool(given)


def test_a_whole_run_stores_the_mix(spark, scratch):
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING"
    spark.createDataFrame([(1, _text("bench"))], "item_id INT, text STRING").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(i, _text(f"w{i} x"), "en", "s") for i in range(30)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    got = corpus_pipeline.run(spark, scratch).orderBy("start").collect()
    assert {r.doc_id for r in got} == set(range(30)) and len(got) > 40
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:k]) for k in range(len(got))]
