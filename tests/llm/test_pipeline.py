"""Test that each pipeline stage removes only its target documents. The toxic word is synthetic."""

import random

import corpus_pipeline
from edgeloom.plans import files
from edgeloom.plans.storage import get_shared_folder
from tests.llm.corpus import documents, replace_random_words, random_words
from tests.llm.encoding import reference_token_ids
from tests.samples import collect_as_dict, table


def write_tables(spark, folder, doc_rows, label_rows, benchmark_rows) -> None:
    docs_df = documents(spark, doc_rows).selectExpr(
        "*", "length(text) AS n_chars", "7 removed_lines"
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    table(spark, label_rows, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, benchmark_rows, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_removes_only_target_documents(
    spark, tmp_path, monkeypatch, word_tokenizer
):
    rng = random.Random(16)
    words = {n: random_words(rng, 80) for n in range(120)}
    benchmark_words = random_words(rng, 15)
    toxic_ids = set(range(0, 120, 10))
    for doc_id in toxic_ids:
        words[doc_id][::25] = ["grobnik"] * 4
    texts = {doc_id: " ".join(words[doc_id]) for doc_id in words} | {200: None, 201: ""}
    texts[1], texts[2] = f"{texts[1]}\nAll the best", f"ALL the best!\n{texts[2]}"
    texts[300] = texts[3]
    texts[301] = " ".join(words[4][:40]) + "\n" + " ".join(words[4][40:])
    texts[202] = " ".join(random_words(rng, 30_000))
    texts[302] = " ".join(random_words(rng, 50) + benchmark_words)
    label_rows = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(100)]
    doc_rows = [*texts.items(), (5, texts[5]), (None, "no id")]
    write_tables(
        spark, tmp_path, doc_rows, label_rows, [(1, " ".join(benchmark_words))]
    )

    stage_inputs = []

    def spy_on_stage(stage):
        def wrapper(session, docs_df, folder):
            stage_inputs.append(docs_df.collect())
            return stage(session, docs_df, folder)

        return wrapper

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    entries_before = files.entries(spark, get_shared_folder(spark))
    chunks_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert (
        len(files.entries(spark, get_shared_folder(spark))) == len(entries_before) + 1
    )

    stage_ids = [{row.doc_id for row in rows} for rows in stage_inputs]
    assert [a - b for a, b in zip(stage_ids, stage_ids[1:])] == [
        toxic_ids,
        {300},
        {301},
        {302},
    ]
    expected_docs = {row.doc_id: row.asDict() for row in stage_inputs[0]}
    expected_docs[2] |= {"text": " ".join(words[2]), "n_chars": len(" ".join(words[2]))}
    assert len(stage_inputs[-1]) == len(stage_ids[-1])
    assert all(row.asDict() == expected_docs[row.doc_id] for row in stage_inputs[-1])
    assert collect_as_dict(chunks_df.groupBy("doc_id").sum("length")) == {
        row.doc_id: len(reference_token_ids(word_tokenizer, row.text)) + 1
        for row in stage_inputs[-1]
    }


def test_removes_near_duplicate_paragraphs_before_packing(
    spark, tmp_path, word_tokenizer
):
    # The paragraphs and their edits are synthetic.
    rng = random.Random(17)
    original = [random_words(rng, size) for size in range(25, 85, 5)]
    near_duplicate = [
        replace_random_words(rng, words, 1 + n % 3) for n, words in enumerate(original)
    ]
    extended = [
        *(replace_random_words(rng, words, 3) for words in original),
        random_words(rng, 30),
    ]
    texts = [
        "\n".join(map(" ".join, lines))
        for lines in (original, near_duplicate, extended)
    ]
    write_tables(spark, tmp_path, list(enumerate(texts)), [], [])

    chunks_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    expected_texts = {0: texts[0], 2: " ".join(extended[-1])}
    assert collect_as_dict(chunks_df.groupBy("doc_id").sum("length")) == {
        doc_id: len(reference_token_ids(word_tokenizer, text)) + 1
        for doc_id, text in expected_texts.items()
    }


def test_empty_input_returns_no_chunks(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
