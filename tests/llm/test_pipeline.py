"""The corpus pipeline on a few documents of known fate."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    def text(name, n=40):
        return " ".join(f"{name}{i}" for i in range(n))

    docs = [(i, text(f"d{i}-"), "a") for i in range(6)]
    docs += [(6, text("d0-"), "copy"), (7, text("x", 8) + " " + text("item", 12), "leak")]
    docs += [(8, None, None), (9, "", None), (5, text("d5-"), "a")]
    schema = "doc_id long, text string, kept string"
    frame = spark.createDataFrame(docs, schema)
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i", text("item", 30))], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, frame, str(tmp_path))
        assert out.columns == frame.columns, name
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {0, 1, 2, 3, 4, 5, 8, 9}


def test_copies_leave_no_remains_and_short_items_count(spark, tmp_path):
    def page(name, end="The end."):
        return "\n".join([f"{name}{i} tells {name}part{i} of a long and quiet story here" for i in range(20)] + ["Of.", end])

    # Invented texts.  A changed and a full copy, a shared line, and a short benchmark item.
    shared = "河水慢慢流过安静的小镇孩子们在桥边数着远处的船只等待晚霞来临"
    texts = {
        1: page("one"), 2: page("one", "Fin."), 3: page("one"),
        4: page("two") + "\n" + shared, 5: page("three") + "\n" + shared,
        6: "what is the capital of Atlantis", 7: "Nobody knows what is the capital of Atlantis, and we won't ask again now.",
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = [("i", "What is the capital of Atlantis?")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    frame = stages["repeated lines"](spark, frame, str(tmp_path))
    assert {r.doc_id: r.text for r in frame.collect()} == {
        k: v.removesuffix("\n" + shared) if k == 5 else v for k, v in texts.items() if k not in (2, 3)
    }
    frame = stages["benchmark passages"](spark, stages["near duplicates"](spark, frame, str(tmp_path)), str(tmp_path))
    assert sorted(r.doc_id for r in frame.collect()) == [1, 4, 5, 7]


def test_all_stages_take_empty_tables(spark, tmp_path):
    for name, columns in (("documents", "doc_id long, text string"), ("benchmark", "item_id string, text string"), ("labels", "doc_id long, toxic int")):
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
