"""End-to-end pipeline tests on a synthetic corpus with documents for each filter stage to remove."""

import hashlib
import random

import corpus_pipeline
from tests.llm.corpus import random_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def write_tables(spark, data_dir, document_rows, benchmark_rows):
    table(spark, document_rows, DOCUMENTS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    benchmark_df = table(spark, benchmark_rows, "item_id long, text string")
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(12)
    clean_texts = [random_text(rng, n) for n in (80, 80, 3, 30_000)]
    benchmark_text = random_text(rng, 25)
    rows = [(n, text, "en", "web") for n, text in enumerate(clean_texts)]
    rows += [(4, random_text(rng, 9), None, None)]
    rows += [
        (10, None, "en", "web"),
        (11, "", "en", "web"),
        (12, "1234 !!", "en", "web"),
    ]
    rows += [(20, clean_texts[0].replace(" ", "\n"), "en", "web"), rows[2]]
    rows += [(30, f"{clean_texts[1]} and so on", "en", "web")]
    rows += [(40, f"{random_text(rng, 50)} {benchmark_text}", "en", "web")]
    data_dir = write_tables(spark, tmp_path, rows, [(1, benchmark_text)])

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    remaining_bad_ids = [[2, 20, 30, 40], [30, 40], [40], []]
    for (name, stage), bad_ids in zip(filters, remaining_bad_ids, strict=True):
        filtered_df = stage(spark, docs_df, data_dir)
        assert filtered_df.dtypes == docs_df.dtypes
        filtered_df.write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(
            [*range(5), *bad_ids]
        )

    decoded_hashes = {
        row.doc_id: row.decoded_sha256
        for row in tokenize(spark, docs_df, data_dir).collect()
    }
    assert decoded_hashes == {
        row[0]: hashlib.sha256(row[1].encode()).hexdigest() for row in rows[:5]
    }


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert tokens_df.isEmpty() and tokens_df.columns[:2] == ["doc_id", "n_tokens"]


def test_keeps_texts_with_letters_when_no_language_labels_exist(spark):
    rows = [(n, text, None, None) for n, text in enumerate(["ünlabelled", "12", None])]
    filtered_df = corpus_pipeline.identify_language(
        spark, table(spark, rows, DOCUMENTS_SCHEMA), ""
    )
    assert [row.doc_id for row in filtered_df.collect()] == [0]
