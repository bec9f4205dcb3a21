"""Main text extraction from web pages with a recurrent block labeller.

Following Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model" (2020), a page is
a sequence of text leaves with tag-path and word vectors (``html_leaves``), and a bidirectional LSTM
(``sequence_labeller``) labels each leaf using the whole page as context. No manual labels are needed: it trains on
pages with explicit article markup, and on synthetic layouts filled with corpus text (``html_layouts``).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.values import is_one_of
from wakeline.llm.columns import valid_text
from wakeline.llm.html_layouts import Layout, Parts
from wakeline.llm.html_leaves import (
    ROLE_BITS,
    BOILERPLATE_MASK,
    VECTOR_SIZE,
    Page,
    extract_leaf_features,
)
from wakeline.llm.sequence_labeller import SequenceLabeller
from wakeline.llm.stages import checkpoint
from wakeline.llm.texts import iter_chunks


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = 200,
    max_bytes: int = 1 << 24,
    n_layouts: int = 1200,
    hidden: int = 24,
    epochs: int = 6,
) -> SequenceLabeller:
    """Train a labeller on ``n_layouts`` synthetic layouts and a hash-based sample of whole pages.

    The sample is limited to ``max_pages`` pages and ``max_bytes`` of HTML in total; pages that exceed the remaining
    budget are skipped. With no pages, the layouts use a placeholder word and the model learns from structure alone.
    """
    html_df = pages.select(valid_text("html").alias("html"))
    sample_hash = F.shiftrightunsigned(F.xxhash64("html"), 1)
    # Oversample by a factor of four to allow for duplicates.
    candidates = html_df.withColumn("draw", sample_hash).filter(
        F.col("draw") <= 2.0**65 * max_pages / max(pages.count(), 1)
    )
    candidates = checkpoint(candidates.dropDuplicates(["draw"]))
    selected_hashes = []
    for page_hash, size in (
        candidates.select("draw", F.octet_length("html"))
        .orderBy("draw")
        .take(max_pages)
    ):
        if size <= max_bytes:
            selected_hashes.append(page_hash)
            max_bytes -= size
    sample = (
        candidates.filter(is_one_of("draw", selected_hashes))
        .toArrow()
        .sort_by("draw")["html"]
        .to_pylist()
    )
    return train_block_labeller(sample, n_layouts, hidden, epochs)


def train_block_labeller(
    html_docs: Sequence[str], n_layouts: int, hidden: int, epochs: int
) -> SequenceLabeller:
    """Train a labeller on in-memory pages and on synthetic layouts generated from their words."""
    pages = [Page(html) for html in html_docs]
    examples = [
        (page, labels) for page in pages if (labels := _article_leaf_mask(page)).any()
    ]
    words = [
        word for page in pages for leaf in page.leaves for word in leaf.text.split()
    ]
    words = words if len(words) >= 1000 else words + ["word"] * 1000
    examples += [labelled_page(Layout(words, seed).page()) for seed in range(n_layouts)]
    pages, labels = zip(*examples, strict=True)
    features = np.split(
        extract_leaf_features(pages),
        np.cumsum([len(page_labels) for page_labels in labels])[:-1],
    )
    return SequenceLabeller.random(VECTOR_SIZE, hidden).fit(features, labels, epochs)


def labelled_page(parts: Parts) -> tuple[Page, np.ndarray]:
    """Build a page from labelled HTML fragments and return it with a mask of its main-text leaves."""
    fragments, is_main = zip(*parts, strict=True)
    page = Page("".join(fragments))
    end_offsets = np.cumsum([len(fragment) for fragment in fragments])
    return (
        page,
        np.array(is_main)[
            np.searchsorted(
                end_offsets, [leaf.position for leaf in page.leaves], "right"
            )
        ],
    )


def extract_page_texts(
    html_docs: Sequence[str], labeller: SequenceLabeller
) -> list[str]:
    """Return the blocks classified as main text for each page, joined by spaces."""
    pages = [Page(html) for html in html_docs]
    lengths = np.array([len(page.leaves) for page in pages])
    scores = np.split(
        np.tanh(labeller.logits(extract_leaf_features(pages), lengths) / 2),
        np.cumsum(lengths)[:-1],
    )
    return [
        " ".join(page.blocks(page_scores.tolist()))
        for page, page_scores in zip(pages, scores, strict=True)
    ]


def extract_main_text(pages: DataFrame, labeller: SequenceLabeller) -> DataFrame:
    """Extract the main text from each row's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded and whitespace is collapsed to single spaces. Null, empty and textless pages
    produce an empty string. Null ids, null URLs and duplicate rows are preserved. Blocks that score exactly on the
    decision boundary are excluded. No shuffle is required.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "html", max_bytes=1 << 20):
            texts = pa.array(
                extract_page_texts(chunk["html"].to_pylist(), labeller), pa.string()
            )
            yield pa.record_batch(
                {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}
            )

    html_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        valid_text("html").alias("html"),
    )
    extracted = html_df.mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _article_leaf_mask(page: Page) -> np.ndarray:
    """Return a mask of the leaves marked up as article content, including the title even inside a header."""
    roles = np.array([leaf.element.roles for leaf in page.leaves], np.int64)
    roles = np.where(roles & ROLE_BITS["title"], roles & ~ROLE_BITS["header"], roles)
    return (roles & ROLE_BITS["article"] > 0) & (roles & BOILERPLATE_MASK == 0)
