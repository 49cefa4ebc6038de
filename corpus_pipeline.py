"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, repeated lines, near-duplicates and benchmark-contaminated documents, then
tokenizes and packs the rest. Each stage reads the materialized output of the previous stage.

All stages handle text of any length without truncation and return empty output for empty input.
Every stage except the last preserves its input columns, regardless of name, and any null values.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from edgeloom.llm import (
    dedup_lines,
    drop_contaminated,
    drop_near_duplicates,
    drop_toxic,
)
from edgeloom.llm.line_dedup import WORD_CHARACTERS
from edgeloom.llm.queries import (
    TOXICITY_THRESHOLD,
    pack_with_checksums,
    train_toxicity_model,
)
from edgeloom.llm.tasks import working_name
from edgeloom.plans.storage import materialize, tidy
from edgeloom.session import build_session
from edgeloom.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``.

    Null or empty text is treated as non-toxic. Duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and update ``n_chars`` for the documents that changed.

    Documents that lose all their words are dropped; those with null text or no words to begin with
    are kept. Duplicate rows count as one document and get the same result. Null ids sort last.
    """
    temp_col = working_name("removed_lines")
    deduped_df = dedup_lines(docs.withColumnRenamed("removed_lines", temp_col))
    is_changed = size("removed_lines") > 0
    result_df = deduped_df.filter(
        ~is_changed | col("text").rlike(f"[{WORD_CHARACTERS}]")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        result_df = result_df.withColumn(
            "n_chars", when(is_changed, length).otherwise(col("n_chars"))
        )
    return result_df.drop("removed_lines").withColumnRenamed(temp_col, "removed_lines")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Rows with a null id, null text or no words are never treated as near-duplicates. Rows with the
    same id and text are deduplicated to one.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``.

    Null or empty text never matches. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning chunks with their token ids and sequence positions.

    Every row is packed, including duplicates and rows with a null id. Null or empty text yields a
    single end token. Only the ``doc_id`` and ``text`` columns are read.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, releasing intermediate results."""
    stage_outputs = []

    @tidy
    def run_stage(stage, docs: DataFrame) -> DataFrame:
        stage_outputs.append(materialize(stage(spark, docs, sf_dir)))
        return stage_outputs[-1].frame

    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_stage(stage, docs)
        if len(stage_outputs) > 1:
            stage_outputs.pop(0).release()
    return docs


def main() -> None:
    """Run the corpus pipeline on a directory of tables and write the packed chunks as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    run_pipeline(build_session("corpus pipeline"), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
