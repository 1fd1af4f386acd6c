"""Toxicity on held-out documents, licence notices, archive audits and the whole pipeline."""

import re
import textwrap

import corpus_pipeline
from pyspark.sql import functions as F

from bridgeflow.llm import fixity, licences, toxicity


def test_toxicity_ranks_held_out_documents(spark, data_root):
    root = f"{data_root}/sf0.1"
    scores = toxicity.toxicity_scores(spark, root).where("held_out")
    rows = scores.join(spark.read.parquet(f"{root}/labels.parquet").where("toxic IS NOT NULL"), "doc_id").collect()
    toxic, clean = ([r["score"] for r in rows if r["toxic"] == t] for t in (1, 0))
    above = sum((a > b) + (a == b) / 2 for a in toxic for b in clean) / (len(toxic) * len(clean))
    assert above > 0.95
    assert sum(s >= 0.5 for s in clean) < 0.02 * len(clean)


def test_toxicity_without_labels_or_text(spark, documents):
    weights = toxicity.fit(documents, spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int"))
    scores = documents.select(toxicity.score(spark, F.col("text"), weights).alias("s")).collect()
    assert {r["s"] for r in scores} == {0.5}


def test_licences_in_other_spelling(spark):
    rows = [(1, "Copyright (c) 2020 A. Person\n" + licences.MIT.replace("\n", " ").lower()), (2, "Text\nreleased under the MIT licence!\nmore"),
            (3, licences.MIT + " But not for you."), (4, None), (5, ""), (6, "LICENSED UNDER CC-BY-NC 4.0")]
    found = licences.licence_matches(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark))
    assert {(r["doc_id"], r["licence"], r["whole_text"]) for r in found.collect()} == {
        (1, "MIT", True), (2, "MIT", False), (6, "CC-BY-NC-4.0", True)}


def test_full_licence_texts(spark):
    whole = {**licences.TEXTS, "MIT": "The MIT License (MIT)\n\n" + licences.MIT}
    assert set(licences.NAMES) - set(whole) == {"AGPL-3.0", "CC-BY-NC-4.0"}
    apache, bsd = whole["Apache-2.0"], whole["BSD-3-Clause"]
    rows = [*whole.items(), ("Apache-2.0", apache[: apache.index("APPENDIX")]),
            # A made-up holder, and bullets for numbers.
            ("BSD-3-Clause", "BSD License\n" + re.sub(r"(?m)^\d\.", "*", bsd).replace("the University", "Example Ltd.").replace(
                "THE REGENTS", "EXAMPLE LTD."))]
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = licences.licence_matches(documents, licences.known_licences(spark)).where("whole_text").collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == [(i, licence) for i, (licence, _) in enumerate(rows)]


def test_licences_in_any_line_width(spark):
    # Made-up holders.  At some of these widths a line starts with "copyright notice" or "copyright holders".
    owners = ["Copyright (c) 2020 A. Person", "Copyright A. Person", "(c) 2019-2020 A. Person", "Copyright: 2020, A. Person"]
    texts = [(name, f"{owners[width % 4]}\n\n" + textwrap.fill(licences.TEXTS[name], width))
             for name in ("MIT", "ISC") for width in range(30, 120)]
    assert any("\ncopyright notice" in text for _, text in texts) and any("\nCOPYRIGHT HOLDERS" in text for _, text in texts)
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = licences.licence_matches(documents, licences.known_licences(spark)).where("whole_text").collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == [(i, name) for i, (name, _) in enumerate(texts)]


def test_audit_finds_each_difference(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RECORDS_PER_FILE", 50)
    pages = spark.range(300).select(F.col("id").alias("page_id"), F.concat(F.lit("http://a/"), "id").alias("url"),
                                    F.when(F.col("id") % 7 > 0, F.repeat(F.lit("é"), F.col("id").cast("int") * 40)).alias("html"))
    records = fixity.warc_records(pages).cache()
    assert fixity.audit(records, records).count() == 0
    places = [(r["file"], r["offset"]) for r in records.orderBy("file", "offset").collect()]
    lost, changed, extra = places[10], places[200], (places[-1][0], places[-1][1] + 10**7)
    at = lambda p: (F.col("file") == p[0]) & (F.col("offset") == p[1])
    # Damaged on purpose for the test.
    damaged = records.where(~at(lost)).withColumn("record", F.when(at(changed), F.lit(b"x")).otherwise(F.col("record"))).union(
        spark.createDataFrame([(*extra, b"y")], records.schema))
    found = {((r["file"], r["offset"]), r["status"]) for r in fixity.audit(records, damaged).collect()}
    assert found == {(lost, "missing"), (changed, "changed"), (extra, "extra")}


def test_pipeline(spark, data_root):
    root = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, root)
        assert kept.columns == documents.columns, name
        assert 0.6 * documents.count() < kept.count() <= documents.count(), name
    assert corpus_pipeline.run(spark, root).columns == ["doc_id", "ids", "decoded"]


def test_pipeline_keeps_documents_without_labels(spark, documents, scratch):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, documents, scratch).count() == documents.count()
