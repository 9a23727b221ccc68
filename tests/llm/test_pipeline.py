"""The whole pipeline over small made-up documents with a fault for each stage."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

INSULT = "You are a disgusting pathetic worthless idiot and everyone hates you"


def test_each_stage_removes_its_faults_and_no_others(spark, sf001, tmp_path):
    chance = random.Random(1)
    known = spark.read.parquet(f"{sf001}/documents.parquet").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    sound = known.where("quality = 1 AND toxic = 0 AND n_chars > 400").orderBy("doc_id")
    texts = [r.text for r in sound.select("text").dropDuplicates().orderBy("text").limit(400).collect()]
    item = " ".join(f"{chance.choice(['river', 'stone', 'bridge', 'field'])}{k}" for k in range(30))
    rows = [(k, t, "en") for k, t in enumerate(texts)]
    rows += [(1000 + k, f"{INSULT}. {' '.join(chance.sample(INSULT.split(), 8))}", "en") for k in range(100)]
    rows += [(2000, texts[7] + f"\n{item}.", "en"), (2001, texts[9], "en"), (2002, "12 345", "en"), (2003, None, None), (2004, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.withColumn("source", F.lit("made up")).withColumn("n_chars", F.length("text"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rated = docs.where("doc_id < 2000").select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"), (F.col("doc_id") >= 1000).cast("int").alias("toxic"))
    rated.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "True"), (3, "the"), (4, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not kept & {*range(1000, 1100), 2000, 2001, 2002, 2003, 2004}
    components = {r.doc_id: r.component_id for r in corpus_pipeline.simhash.near_duplicates(docs.where("doc_id < 1000")).collect()}
    assert len(kept) >= 0.97 * len(set(components.values()))
