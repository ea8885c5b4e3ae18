"""All stages of the corpus pipeline on a small made-up corpus with odd columns and rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from newsloom.llm.mixing import mixed_documents

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, `meta.lang` string, slot_number int"


def test_every_stage_keeps_columns(spark, scratch_dir):
    words = [f"word{i}" for i in range(997)]
    text = lambda i: " ".join(words[(i * 31 + k * (i % 13 + 1)) % 997] for k in range(60))
    passage = " ".join(f"passage{k}" for k in range(40))
    rows = [(i, text(i), "en", f"s{i % 3}", None, f"m{i}", i) for i in range(300)]
    rows += [(1000 + i, text(5), None, None, 1, "copy", i) for i in range(20)]
    rows += [(2000, passage, "en", "s1", 1, None, None), (None, None, None, None, None, None, None), (2001, "", "", "", 0, "", 0)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 300, 2)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    got = corpus_pipeline.run(spark, scratch_dir)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "meta.lang", "slot_number", "slot", "shard"]
    kept = got.collect()
    assert all(r["text"] == text(r["doc_id"]) and r["meta.lang"] == f"m{r['doc_id']}" and r["slot_number"] == r["doc_id"]
               for r in kept)
    assert 200 < len({r["doc_id"] for r in kept}) <= 300
    assert len({(r["shard"], r["slot"]) for r in kept}) == len(kept)


def test_mix_follows_content(spark):
    rows = [(i, "w " * (i * 7 % 50 + 1), f"s{i % 2}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = [sorted(r["doc_id"] for r in mixed_documents(d).collect())
             for d in (docs, docs.repartition(7), docs.orderBy(F.desc("text")))]
    assert mixed[0] == mixed[1] == mixed[2]
