"""Tests that every pipeline stage takes effect and clean documents pass through unchanged."""

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from pennant.llm.corpus import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from tests.llm.texts import create_documents_df, generate_text, with_clashing_columns

# An insult made up for the test.
TOXIC_WORD = "snorkelwit"
BENCHMARK_ITEM = generate_text("item", 30)


def write_dataset(spark, data_dir, rows) -> str:
    docs_df = with_clashing_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "bigint(length(text)) as n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = docs_df.filter("doc_id >= 100").selectExpr(
        "doc_id", f"int(contains(text, '{TOXIC_WORD}')) as toxic"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).limit(len(rows))
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_removes_injected_bad_data_and_keeps_clean_documents(
    spark, tmp_path, monkeypatch
):
    original = generate_text("original", 200)
    footer = "all\nrights\nreserved"
    clean_texts = {
        1: None,
        3: original,
        6: f"{generate_text(6, 30)}\n{footer}",
        10: generate_text("long", 50_000),
        None: "no id",
    }
    clean_texts |= {n: generate_text(n, 30) for n in range(100, 160)}
    rows = [
        *clean_texts.items(),
        (2, ""),
        (3, original),
        (4, original),
        (5, f"well {original}"),
    ]
    rows += [
        (7, f"{generate_text(7, 30)}\n{footer}"),
        (8, f"{generate_text(8, 30)} {BENCHMARK_ITEM.upper()}"),
    ]
    rows += [
        (n, f"{generate_text(n, 15)} {TOXIC_WORD} {generate_text(-n, 15)}")
        for n in [9, *range(160, 190)]
    ]

    def with_input_validation(stage):
        def run(session, docs_df, data_dir):
            assert (
                docs_df.dtypes
                == session.read.parquet(f"{data_dir}/documents.parquet").dtypes
            )
            assert docs_df.filter("not n_chars <=> length(text)").isEmpty()
            return stage(session, docs_df, data_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, with_input_validation(f)) for name, f in corpus_pipeline.STAGES],
    )
    result = corpus_pipeline.run(spark, write_dataset(spark, tmp_path, rows)).collect()
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )
    assert len(result) == len(clean_texts) + 1
    assert {
        row.doc_id: tokenizer.decode(row.token_ids) or "" for row in result
    } == clean_texts | {1: "", 7: generate_text(7, 30)}


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_dataset(spark, tmp_path, [])).collect() == []
    )
