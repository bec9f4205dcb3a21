"""Corpus operators with production settings, each exposed as ``query(spark, data_dir)`` over a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import (
    clustering,
    decontamination,
    exact_duplicates,
    fingerprints,
    language,
    lexical_search,
    main_text,
    near_duplicates,
    personal_data,
    quality,
    repeats,
    subwords,
    toxicity,
)
from wakeline.queries.inputs import path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(path(data_dir, name))


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The labels of a 20% split, flagged ``held_out``, are excluded from training."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = toxicity.fit_toxicity(
        docs, table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's entity counts by kind, a hash of its entity spans, all spans and the sanitised text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return personal_data.sanitise(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.KINDS
        ),
        F.sha2(format_spans(filter_spans(*personal_data.KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
        F.col("text").alias("sanitised_text"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all (document, benchmark item) pairs where the document contains the item, verbatim or paraphrased."""
    return decontamination.find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct segmentations per document and check that each decodes back to the original text."""
    return subwords.sample_segmentations(
        table(spark, data_dir, "documents"), subwords.load_vocabulary(spark)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = table(spark, data_dir, "pages")
    return main_text.extract_main_text(pages, main_text.fit_block_labeller(pages))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 100+ bytes and return per-document counts and a hash of the remaining bytes."""
    return repeats.remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on heuristic rules instead of labelled data."""
    docs = table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document retained from its group of exact duplicates."""
    return exact_duplicates.find_exact_duplicates(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A 25% split, flagged ``held_out``, is excluded from training."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents whose 4-word shingles have a Jaccard similarity of at least 85%."""
    jaccard = near_duplicates.Jaccard(words=4, percent=85)
    return near_duplicates.find_near_duplicates(
        table(spark, data_dir, "documents"), jaccard
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's length and fingerprint, used to identify later versions of it."""
    return fingerprints.fingerprint_documents(table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=40) and return each embedding's cluster and squared distance, with inertia and centroid hash."""
    kmeans = clustering.KMeans(n_clusters=40, dimensions=64, rounds=5, seed=2)
    result = clustering.cluster_embeddings(table(spark, data_dir, "embeddings"), kmeans)
    clusters = result.clusters.select(
        "cluster",
        "cluster_inertia",
        F.lit(result.inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    return result.assignments.join(F.broadcast(clusters), "cluster").select(
        *result.assignments.columns, *clusters.columns[1:]
    )


def benchmark_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    docs = table(spark, data_dir, "documents")
    items = table(spark, data_dir, "benchmark")
    return lexical_search.rank_documents(
        docs, items, top=50, bm25=lexical_search.Bm25(k1_tenths=20, b_percent=50)
    )
