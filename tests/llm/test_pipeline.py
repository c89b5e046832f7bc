"""The corpus pipeline: what each stage drops and keeps."""

import os

import corpus_pipeline as pipeline
from feedscope.session import saved

STORY = "the river and the old mill stand in the quiet valley where {} walks every morning with a small dog and a stick"


def test_stages_on_small_rows(spark, tmp_path):
    item = "which of these seven planets has the longest day and the shortest year of them all"
    rows = [(i, f"{STORY.format(chr(97 + i) * 9)} {i * 7919} {chr(98 + i) * 5}\nSubscribe now", "en") for i in range(12)]
    long = " ".join(f"word{i}" for i in range(400))
    rows += [(20, long, "en"), (21, long + " end", None), (22, long, "en"), (22, long, "en"), (30, "123 !!", "en"),
             (31, None, None), (32, f"quiz night {item} good luck", "en"), (None, "eine kleine geschichte ohne nummer", "de")]
    docs = spark.createDataFrame([(i, t, lang, "s", 0) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = []
    for name, stage in pipeline.STAGES[:-1]:
        out = saved(stage(spark, docs, str(tmp_path)), "pipeline-test")
        assert out.columns == docs.columns, name
        docs = out
        kept.append(sorted((r.doc_id for r in docs.select("doc_id").collect()), key=str))
    first = sorted([i for i, t, _ in rows if t and any(c.isalpha() for c in t)], key=str)
    assert kept[0] == kept[1] == first
    assert all("Subscribe" not in r.text for r in docs.collect())
    assert [i for i in kept[2] if i in (20, 21, 22)] == [20]
    assert None in kept[2] and 32 in kept[2] and set(kept[2]) - set(kept[3]) == {32}
    coded = pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert len(coded) == len(kept[3]) and all(r.n_tokens == len(r.ids) for r in coded)


def test_documents_stay_when_no_language_can_be_learned(spark, tmp_path):
    rows = [(1, "a short story", None), (2, "eine kurze geschichte", None), (3, "12 !", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = pipeline.identify_language(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, None), (2, None)]


def test_run_over_table(spark, small_dir):
    out = pipeline.run(spark, small_dir)
    total = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).count()
    assert 0.5 * total < out.count() < total
