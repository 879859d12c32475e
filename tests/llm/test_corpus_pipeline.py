from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

#: Made up for the test.
KEY = "00112233445566778899aabbccddeeff00112233"


def test_every_stage_decides_and_clean_documents_stay(spark, make_docs, prose, tmp_path):
    sentence = lambda seed, n: f"{prose(seed, n).capitalize()}."
    rows = [(k, f"{sentence(k, 60)} {sentence(k + 900, 40)}") for k in range(300)]
    rows += [(k, prose(k, 60).upper().replace(" ", "!! ")) for k in range(300, 360)]
    leak, secret = sentence(5000, 40), sentence(5001, 40)
    near = rows[7][1].split()
    near[50] = "changed"
    extra = [(400, rows[5][1]), (401, " ".join(near)), (402, f"{sentence(5002, 60)} {leak}"), (403, f"{secret} token = {KEY} {secret}")]
    docs = make_docs(rows + extra + [(5, rows[5][1])]).withColumn("key", F.lit("clash"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = docs.select("doc_id", (~F.col("doc_id").between(300, 359)).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    labels.distinct().write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    left, kept = docs, {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, left, str(tmp_path)).write.parquet(str(tmp_path / f"stage{k}"))
        left = spark.read.parquet(str(tmp_path / f"stage{k}"))
        kept[name] = sorted(r.doc_id for r in left.select("doc_id").collect())
        assert left.columns == docs.columns or k == len(corpus_pipeline.STAGES) - 1

    clean = set(range(300))
    assert kept["quality classifier"] == sorted([*clean, 5, 400, 401, 402, 403])
    assert kept["near duplicates"] == sorted([*clean, 402, 403])
    assert kept["benchmark decontamination"] == kept["secret scans"] == sorted([*clean, 403])
    assert KEY not in left.where("doc_id = 403").first().text if 403 in kept["source mixing"] else True
    assert set(kept["source mixing"]) <= clean | {403}


def test_empty_tables_give_an_empty_mix(spark, make_docs, tmp_path):
    make_docs([]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
