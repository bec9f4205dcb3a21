"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. Every stage except the last filters ``docs`` and preserves its schema.
Null texts are treated as empty, so exact deduplication keeps at most one of them. Empty input yields empty output.
"""

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm import (
    decontamination,
    exact_duplicates,
    near_duplicates,
    subwords,
    toxicity,
)
from wakeline.llm.queries import table
from wakeline.session import build_session
from wakeline.sources import files
from wakeline.sources.tables import store
from wakeline.workspace import new_temp_path, scratch_space

log = logging.getLogger(__name__)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the rows it flags.

    Nothing is dropped if there are no labels. Rows are scored on their full text, so duplicates get the same result.
    """
    model = toxicity.fit_toxicity(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on the full text, ignoring whitespace differences and keeping one row with the lowest id."""
    return exact_duplicates.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (Jaccard threshold of 0.8 on 5-word shingles).

    Long texts are not truncated. Rows that share an id are kept or dropped together; rows with a null id are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or paraphrased, anywhere in their full text.

    Rows that share an id are kept or dropped together; rows with a null id are kept.
    """
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample SentencePiece segmentations of each document and verify that they decode to the original text.

    Long texts are not truncated, and duplicate rows get identical samples.
    """
    return subwords.sample_segmentations(docs, subwords.load_vocabulary(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    return run_with_checkpoints(spark, sf_dir, new_temp_path(spark, "corpus"))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run all stages, checkpointing each result under ``output`` so that an interrupted run can be resumed.

    A completed stage writes a marker to ``_finished`` with its directory and row count, and is skipped on later
    runs. Each attempt writes to a new directory, so partial output is never read and nothing is overwritten.
    """
    source_uri = files.resolve_path(spark, sf_dir)[1].toString()
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        marker_path = files.join(output, "_finished", f"{name}.json")
        checkpoint = files.read_json(spark, marker_path)
        if checkpoint is None:
            stage_dir = f"{name}-{uuid.uuid4().hex}"
            with scratch_space(spark):
                stage_df = store(
                    stage(spark, docs, sf_dir), files.join(output, stage_dir)
                )
            checkpoint = {
                "tables": source_uri,
                "folder": stage_dir,
                "rows": stage_df.count(),
            }
            files.write_json(spark, marker_path, checkpoint)
        elif checkpoint["tables"] != source_uri:
            raise ValueError(
                f"{output} was built from {checkpoint['tables']}; choose another output folder."
            )
        log.info(
            "Stage %s left %d rows in %s.",
            name,
            checkpoint["rows"],
            checkpoint["folder"],
        )
        docs = spark.read.parquet(files.join(output, checkpoint["folder"]))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="the folder for all stages; name it again to resume a stopped run",
    )
    arguments = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    run_with_checkpoints(build_session(), arguments.data_dir, arguments.output)
