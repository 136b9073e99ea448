"""The chained stages on odd rows. All texts are made up; the copied and leaked ones too."""

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

WORDS = "the river runs past old stone houses where people talk about bread and weather every quiet morning".split()


def prose(seed: int, count: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1)) % len(WORDS)] + ("" if i % 3 else str(seed)) for i in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    leaked = prose(900, 30)
    rows = [(i, prose(i, 80), "en", "ab"[i % 2]) for i in range(60)]
    rows += [(100, prose(3, 80), "en", "a"), (101, prose(4, 79) + " end", "en", "b"), (102, prose(50, 40) + " " + leaked, "en", "a"),
             (103, None, "en", None), (104, "", None, "a"), (105, "12 34 !!", "en", "b"), (None, prose(300, 80), "en", "a"),
             (None, prose(301, 80), None, None), (None, "?? 77", "en", "a"), (106, prose(302, 60), "en", None)]
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_keeps_clean_documents_and_drops_the_rest(spark, folder):
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in pipeline.STAGES:
        docs = pipeline.cut_lineage(stage(spark, docs, folder))
        ids[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        if name != "sharding":
            assert docs.columns == columns
    clean = {*range(60), 102, 106}
    assert set(ids["language"]) == clean | {100, 101, None} and ids["language"].count(None) == 2
    assert set(ids["near_duplicates"]) == clean | {None}
    assert set(ids["decontamination"]) == clean - {102} | {None}
    assert ids["mixing"].count(None) >= 1 and set(ids["mixing"]) <= clean | {None}
    assert sorted(ids["sharding"], key=str) == sorted(ids["mixing"], key=str)


def test_no_documents(spark, folder, tmp_path):
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
