import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_text, collect_sorted_rows
from tests.support import assert_same_rows, run_sql
from wakeline.llm import queries, queries_sql
from wakeline.llm.lexical_search import Bm25, rank_documents
from wakeline.llm.term_automaton import TermAutomaton

COLUMNS = ("item_id", "rank", "doc_id", "score")


def tokenize(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in terms]


def make_items_df(spark, rows):
    items = spark.createDataFrame(rows, "item_id long, text string")
    return items.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in ("term", "terms", "block", "score", "doc_id")
        ),
    )


def brute_force_bm25(docs, items, top_k, bm25):
    term_freqs = [
        (doc_id, Counter(terms)) for doc_id, text in docs if (terms := tokenize(text))
    ]
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    n_docs = len(term_freqs)
    n_tokens = sum(counts.total() for _, counts in term_freqs)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(tokenize(text))

    def score_term(term, counts):
        length_norm = (
            100 - bm25.b_percent + bm25.b_percent * counts.total() * n_docs // n_tokens
        )
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        return idf * (
            10**9 * counts[term] // (1000 * counts[term] + bm25.k1_tenths * length_norm)
        )

    for item_id in sorted(query_terms, key=lambda x: (x is None, x)):
        hits = [
            (
                doc_id,
                sum(
                    score_term(t, counts) for t in query_terms[item_id] & counts.keys()
                ),
            )
            for doc_id, counts in term_freqs
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        yield from (
            (item_id, rank, *hit)
            for rank, hit in enumerate(hits[:top_k], 1)
            if hit[1] > 0
        )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbéÉ1 _\0\n", max_size=20), min_size=1, max_size=5)
)
def test_automaton_counts_whole_terms_only(texts):
    vocab = [term.encode() for term in ("a", "aa", "ab", "b", "ba", "é", "aé", "1")]
    result = TermAutomaton(vocab).count(pa.array(texts, pa.string()))
    expected = Counter(
        (row, vocab.index(t))
        for row, text in enumerate(texts)
        for t in tokenize(text)
        if t in vocab
    )
    assert dict(zip(zip(result.rows, result.terms), result.counts)) == expected
    assert result.lengths.tolist() == [len(tokenize(text)) for text in texts]


@pytest.mark.parametrize(
    ("top", "bm25", "block_bytes", "partitions"),
    [(3, Bm25(), 1 << 20, 1), (40, Bm25(20, 100), 250, 4)],
)
def test_ranking_matches_brute_force_bm25(spark, top, bm25, block_bytes, partitions):
    docs = [(i, make_text(i, 1 + i % 60)) for i in range(1400)]
    docs += [(-i, "The same page, again and again.") for i in range(1, 700)]
    docs += [
        (None, "the same page, again and again"),
        (5000, None),
        (5001, ""),
        (5002, "?!"),
        (5003, "RÉ ré-Ré"),
    ]
    docs += [
        (5004, f"{make_text(0, 100_000)} needle"),
        (5005, "needles, twice"),
        (5005, "needles, twice"),
    ]
    items = [(i, make_text(-i, 8)) for i in range(10)]
    items += [
        (10, "SAME page"),
        (11, "needle needle"),
        (11, "twice"),
        (12, None),
        (13, "absent"),
        (None, "rÉ"),
    ]
    result = rank_documents(
        documents(spark, docs, partitions),
        make_items_df(spark, items),
        top,
        bm25,
        block_bytes,
    )
    assert collect_sorted_rows(result, *COLUMNS) == list(
        brute_force_bm25(docs, items, top, bm25)
    )


def test_term_in_every_document_of_large_corpus_returns_no_hits(spark):
    assert rank_documents(
        documents(spark, ["common"] * 600), make_items_df(spark, [(0, "common")])
    ).isEmpty()


def test_sample_corpus_results_match_reference_sql(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    expected = run_sql(queries_sql.BENCHMARK_SEARCH_RESULTS, sf_dir)
    assert_same_rows(queries.benchmark_search_results(spark, sf_dir), expected)


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(0, "word")]), ([None, "-"], [(0, "word")]), (["word"], [])],
)
def test_inputs_without_terms_return_no_hits(spark, texts, items):
    result = rank_documents(documents(spark, texts), make_items_df(spark, items))
    assert (result.columns, result.count()) == (list(COLUMNS), 0)
