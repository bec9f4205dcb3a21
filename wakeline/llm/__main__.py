"""Command-line interface for the corpus operators: ``python -m wakeline.llm QUERY DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wakeline.llm import queries
from wakeline.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.document_languages,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.personal_data_spans,
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
        queries.repeated_strings,
        queries.benchmark_leaks,
        queries.sampled_segmentations,
        queries.document_fingerprints,
        queries.embedding_clusters,
        queries.benchmark_search_results,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one query on a directory of tables and write the result to a new directory."""
    parser = argparse.ArgumentParser(
        prog="wakeline.llm", description="Operators on text corpora."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument(
            "data_dir", help="the folder of documents.parquet and the other tables"
        )
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](spark or build_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
