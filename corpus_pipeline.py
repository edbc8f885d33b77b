"""Turn raw documents into token ids: filter by language, deduplicate, decontaminate, then tokenise.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

The data folder contains `documents.parquet` and `benchmark.parquet`. Each stage is checkpointed to the shared folder
and read back by the next, so losing an executor does not recompute completed stages. All stages but the last filter
rows, preserve all columns, and return an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from hazeline.llm import bpe
from hazeline.llm.corpus import read_corpus_table
from hazeline.llm.decontamination import drop_contaminated
from hazeline.llm.exact_dedup import drop_exact_duplicates
from hazeline.llm.jaccard_join import drop_near_duplicates
from hazeline.llm.language_id import filter_by_language_score, train_language_model
from hazeline.llm.stages import store
from hazeline.llm.vocabularies import vocabulary_path
from hazeline.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts with no letters or no likely language.

    Documents are scored on text alone and need no label. If no document is labelled, all texts that contain a
    letter are kept.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near duplicates (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or paraphrased."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and the decoded text."""
    path = vocabulary_path(bpe.TOKENIZER)
    # Materialise the ids between the two steps so that a task needs one Python worker at a time rather than two.
    return bpe.summarise_encoded(
        store(bpe.encode(docs, path), "token-ids"), path, with_ids=True
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
