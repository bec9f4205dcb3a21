import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_text,
    collect_sorted_rows,
)
from tests.support import assert_same_rows, run_sql
from wakeline.llm import near_duplicates, queries, queries_sql
from wakeline.llm.arrays import mix64
from wakeline.llm.bitmaps import BitmapFilter, parity_bitmap
from wakeline.llm.components import connected_components
from wakeline.llm.divide_skip import divide_skip, build_inverted_lists
from wakeline.llm.near_duplicates import (
    Jaccard,
    drop_near_duplicates,
    find_near_duplicates,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def brute_force_near_duplicates(texts, jaccard):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^ \t-\r]+", text.encode().lower())
        starts = range(max(len(words) - jaccard.words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + jaccard.words]) for start in starts}
        )
    roots = np.arange(len(shingle_sets))
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= jaccard.percent * len(left | right):
            roots[roots == max(roots[a], roots[b])] = min(roots[a], roots[b])
    return [
        (doc_id, len(shingles), roots[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


@given(
    st.lists(st.sets(st.integers(0, 24), min_size=1), min_size=2, max_size=20),
    st.integers(1, 12),
)
def test_divide_skip_finds_exactly_the_sets_meeting_overlap_threshold(sets, threshold):
    inverted_lists = build_inverted_lists(
        [np.array(sorted(tokens)) for tokens in sets]
    )[-1]
    result = divide_skip(
        inverted_lists,
        threshold,
        len(sets) - 1,
        lambda record_id: threshold + record_id % 2,
    )
    assert list(result) == [
        i
        for i, other in enumerate(sets[:-1])
        if len(other & sets[-1]) >= threshold + i % 2
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(1, 150)), min_size=1, max_size=20
    ),
    st.integers(1, 100),
)
def test_bitmap_filter_has_no_false_negatives_at_any_width(spans, percent):
    sets = [set(range(start, start + size)) for start, size in spans]
    bitmaps = [
        parity_bitmap(mix64(np.array(sorted(tokens), np.uint64))) for tokens in sets
    ]
    bitmap_filter = BitmapFilter(
        bitmaps, np.array([len(tokens) for tokens in sets]), percent
    )
    true_matches = {
        i
        for i, other in enumerate(sets)
        if 100 * len(other & sets[0]) >= percent * len(other | sets[0])
    }
    assert true_matches <= set(bitmap_filter.candidates(bitmaps[0], len(sets[0])))


def make_template_pages(count):
    """Return 300-word pages that vary in 20 slots of four possible values, and each page's slot choices."""
    choices = np.random.default_rng(0).integers(4, size=(count, 20))
    words = [f"w{position}" for position in range(300)]
    pages = []
    for page_choices in choices:
        words[7::15] = (
            f"slot{slot}is{choice}" for slot, choice in enumerate(page_choices)
        )
        pages.append(" ".join(words))
    return pages, choices


@pytest.fixture
def texts_sent(monkeypatch):
    """Record the number of texts shuffled to the indexes in each search pass."""
    counts = []
    original_search = near_duplicates._search

    def search_spy(assigned_texts, *args):
        counts.append(assigned_texts.count())
        return original_search(assigned_texts, *args)

    monkeypatch.setattr(near_duplicates, "_search", search_spy)
    return counts


def test_template_pages_keep_all_matches_with_few_texts_reshuffled(spark, texts_sent):
    pages, choices = make_template_pages(2000)
    roots = np.arange(len(pages))
    # Each slot appears in 4 of a page's 297 shingles, so Jaccard similarity reaches 85% if at most six slots differ.
    for a, b in zip(
        *np.nonzero((choices[:, None] != choices).sum(axis=2) <= 6), strict=True
    ):
        roots[roots == max(roots[a], roots[b])] = min(roots[a], roots[b])
    result = find_near_duplicates(documents(spark, pages), Jaccard(4, 85))
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == [
        (doc_id, 297, root) for doc_id, root in enumerate(roots)
    ]
    assert len(set(roots)) < len(pages) - 30
    assert 0 < sum(texts_sent[1:]) < len(pages) / 2


def test_sample_corpus_groups_match_reference_sql(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    assert_same_rows(
        queries.near_duplicate_groups(spark, sf_dir),
        run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, sf_dir),
    )


@pytest.mark.parametrize("jaccard", [Jaccard(4, 85), Jaccard(1, 80)], ids=str)
def test_large_groups_with_small_block_size_match_brute_force(spark, jaccard):
    rng = random.Random(1)
    base_text = make_text(0, 150)
    source_words = make_text(1, 400).split()
    texts = [
        replace_random_words(rng, base_text, rng.choice([0, 0.01, 0.02, 0.05, 0.1]))
        for _ in range(90)
    ]
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{make_text(2, 80)} {make_text(seed, rng.randrange(25))}"
        for seed in range(100, 160)
    ]
    texts += [" ".join(rng.choices("aAbÉé", k=rng.randrange(9))) for _ in range(100)]
    rng.shuffle(texts)
    result = find_near_duplicates(documents(spark, texts), jaccard, block_docs=5)
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == brute_force_near_duplicates(
        texts, jaccard
    )


def test_threshold_is_inclusive_and_blank_texts_and_null_ids_are_singletons(spark):
    def make_numbered_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    long_text = " ".join(map(str, range(150_004)))
    rows = [
        make_numbered_text("a", 20),
        make_numbered_text("A", 16),
        make_numbered_text("b", 20),
        make_numbered_text("b", 15),
        None,
        " \n",
        long_text,
        long_text + " end",
    ]
    docs = documents(spark, [*rows, (8, "x y"), (8, "x y"), (9, "X\ty"), (None, "x y")])
    assert collect_sorted_rows(find_near_duplicates(docs), *RESULT_COLUMNS) == [
        *[
            (0, 20, 0),
            (1, 16, 0),
            (2, 20, 2),
            (3, 15, 3),
            (4, 0, 4),
            (5, 0, 5),
            (6, 150_000, 6),
            (7, 150_001, 6),
        ],
        *[(8, 1, 8), (8, 1, 8), (9, 1, 8), (None, 1, None)],
    ]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.isEmpty()
    assert deduplicated.columns == docs.columns


def test_connected_components_of_shuffled_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
    ]
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(result, "node", "root") == [
        (n, 100 * (n > 100)) for n in [*range(1, 40), *range(101, 400), 999]
    ]
