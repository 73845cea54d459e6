from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    make_junk_text,
    make_edge_case_documents,
    make_prose,
)
from tests.support import assert_same_rows, frame, to_tuples

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "All rights reserved."
QUESTION = make_prose(999, 14).replace("\n", " ")


def write_input_tables(spark, data_dir, texts, labels, benchmark_items):
    rows = [
        (n, text, None, (None, "a", "b")[(n or 0) % 3], len(text) if text else None)
        for n, text in texts
    ]
    documents(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    frame(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_applies_every_stage_and_retains_clean_documents(spark, tmp_path):
    clean_texts = [(n, make_prose(n, 30 + 2 * n)) for n in range(100)]
    texts = [
        *clean_texts,
        *((n, make_junk_text(n)) for n in range(100, 140)),
        *((n, f"{make_prose(n)}\n{FOOTER}") for n in range(140, 150)),
        (150, clean_texts[70][1].replace(" ", "  ")),
        (151, f"{make_prose(151)} {QUESTION}"),
        *make_edge_case_documents(),
    ]
    labels = [
        (n, int(not 100 <= n < 140)) for n in (*range(140), 9001, 9002, 9003, 9007)
    ]
    data_dir = write_input_tables(spark, tmp_path, texts, labels, [(1, QUESTION)])

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        outputs.append(docs_df.select("doc_id", "text", "n_chars").collect())
    filtered, cleaned, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in rows) for rows in outputs
    )

    assert not any(filtered[n] for n in range(100, 140)) and filtered == cleaned
    assert [row.doc_id for row in outputs[1] if FOOTER in (row.text or "")] == [140]
    assert all(row.n_chars == len(row.text) for row in outputs[1] if row.text)
    assert (cleaned[150], deduplicated[150], cleaned[9011], deduplicated[9011]) == (
        1,
        0,
        2,
        1,
    )
    assert deduplicated - decontaminated == {151: 1}
    assert all(decontaminated[n] == 1 for n in (*range(100), *range(140, 150)))
    assert max(mixed[n] for n in range(100)) == 2
    rerun_df = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(
        rerun_df.select("doc_id", "epoch"), to_tuples(docs_df.select("doc_id", "epoch"))
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).count()
        == 0
    )
