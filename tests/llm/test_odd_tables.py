"""Every corpus operator and pipeline stage on odd tables: nulls everywhere, repeated rows, long texts, clashing columns, no rows.

All texts, names and addresses are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mailframe.llm import jobs
from mailframe.llm.inputs import prepare

# Names that the operators use for columns of their own.
CLASHING = ["row", "key", "language", "leaks", "license", "before", "total", "place", "code", "root", "text_hash", "good", "spans", "mix_key", "Block"]
DOCUMENTS = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{name}` string" for name in CLASHING)


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(3, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(11)
    root = str(tmp_path_factory.mktemp("odd-tables"))
    extra = ["own"] * len(CLASHING)
    item = words(rng, 40)
    rows = [(k, words(rng, 60), "aa" if k % 2 else "bb", "web" if k % 3 else "book", *extra) for k in range(60)]
    rows += [
        (100, None, None, None, *extra),
        (101, "", "aa", "web", *extra),
        (102, words(rng, 200_000), "aa", "web", *extra),
        (103, f"{words(rng, 30)} {item} {words(rng, 30)}", "aa", "web", *extra),
        (104, f"{words(rng, 50)} write to ann@mail.example now", "bb", "book", *extra),
        (105, rows[5][1], "bb", "book", *extra),
        (None, words(rng, 60), "aa", "web", *extra),
        (3, words(rng, 60), "aa", "web", *extra),
        rows[7],
    ]
    docs = prepare(spark).createDataFrame(rows, DOCUMENTS)
    docs.write.parquet(f"{root}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{root}/empty/documents.parquet")
    others = {
        "benchmark": spark.createDataFrame([(0, item), (1, None), (None, "x")], "item_id long, text string"),
        "labels": spark.createDataFrame([*((k, k % 2, k % 2) for k in range(60)), (61, None, None)], "doc_id long, toxic int, quality int"),
        "conversations": spark.createDataFrame([(1, 0, "Ann", "hi"), (None, None, None, None)], "conv_id long, turn int, role string, text string"),
    }
    for name, table in others.items():
        table.write.parquet(f"{root}/full/{name}.parquet")
        table.limit(0).write.parquet(f"{root}/empty/{name}.parquet")
    return root


ONE_ROW_PER_DOCUMENT = [jobs.near_duplicate_groups, jobs.document_personal_data, jobs.document_languages, jobs.document_licenses, jobs.quality_sample, jobs.document_toxicity]
OTHERS = [jobs.document_fingerprints, jobs.source_mix, jobs.benchmark_leaks, jobs.chat_perspectives]


@pytest.mark.parametrize("job", ONE_ROW_PER_DOCUMENT, ids=lambda job: job.__name__)
def test_jobs_return_every_document(spark, folder, job):
    assert job(spark, f"{folder}/full").count() == 69
    assert job(spark, f"{folder}/empty").count() == 0


@pytest.mark.parametrize(("job", "rows"), list(zip(OTHERS, [69, None, 1, 2])), ids=lambda value: getattr(value, "__name__", ""))
def test_other_jobs_survive_odd_rows(spark, folder, job, rows):
    found = job(spark, f"{folder}/full").count()
    assert found >= 69 if rows is None else found == rows
    assert job(spark, f"{folder}/empty").count() == 0


def test_fingerprints_of_documents_without_an_id(spark, folder):
    rows = jobs.document_fingerprints(spark, f"{folder}/full").where("doc_id IS NULL").collect()
    text = spark.read.parquet(f"{folder}/full/documents.parquet").where("doc_id IS NULL").first()["text"]
    assert [(r["n_chars"], r["edited_sha256"], r["edited_fingerprint"], r["near_next"]) for r in rows] == [(len(text), None, None, None)]
    assert rows[0]["fingerprint"] is not None


def test_stages_drop_only_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/full/documents.parquet")
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{folder}/full").checkpoint()
        assert kept.columns == docs.columns
        assert kept.where(" AND ".join(f"`{c}` = 'own'" for c in CLASHING)).count() == kept.count()
        gone[name] = sorted(r["doc_id"] for r in docs.select("doc_id").exceptAll(kept.select("doc_id")).collect())
        docs = kept
    # Document 105 copies 5, and one row is there twice; two different texts share the id 3 and both stay.
    assert gone == {"language_id": [100, 101], "near_duplicates": [7, 105], "decontamination": [103], "personal_data": []}
    assert docs.where("doc_id = 104").first()["text"].endswith("write to [EMAIL] now")
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, f"{folder}/full")
    assert mixed.select("text").distinct().count() == docs.count()
    assert mixed.where(F.col("key") == "own").count() == mixed.count()


def test_texts_stay_if_no_document_has_a_language(spark, folder):
    docs = spark.read.parquet(f"{folder}/full/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, f"{folder}/full")
    assert kept.columns == docs.columns
    assert [r["doc_id"] for r in docs.select("doc_id").exceptAll(kept.select("doc_id")).orderBy("doc_id").collect()] == [100, 101]


def test_pipeline_of_an_empty_table_is_empty(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0
