import random
import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_text,
    collect_sorted_rows,
)
from wakeline.llm import decontamination
from wakeline.llm.decontamination import (
    ContaminationRules,
    common_subsequence_length,
    drop_contaminated,
    find_contamination,
)
from wakeline.llm.latent import MAX_COLUMNS, Passages, fit_latent_space
from wakeline.llm.short_items import ShortItems
from wakeline.workspace import scratch_path, scratch_space

ITEM_SCHEMA = "item_id long, text string"


@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 4)))
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    dp = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, j in np.ndindex(len(first), len(second)):
        dp[i + 1, j + 1] = max(
            dp[i, j] + (first[i] == second[j]), dp[i, j + 1], dp[i + 1, j]
        )
    assert common_subsequence_length(first, second) == dp[-1, -1]


def test_sketch_recovers_leading_subspace_of_exact_svd(spark):
    rng, n_terms = np.random.default_rng(0), 161
    terms = (
        1 + 20 * rng.integers(8, size=(200, 1)) + rng.integers(20, size=(200, 40))
    ).astype(np.uint8)
    passages = Passages.cut(terms.ravel(), np.arange(201) * 40)
    corpus = spark.createDataFrame(
        pa.table({"terms": passages.to_arrow()})
    ).repartition(3)
    idf, *_, vectors = fit_latent_space(
        corpus, passages, n_terms, rank=8, power_steps=3
    )
    rows, columns, counts = passages.counts()
    tfidf = np.zeros((400, n_terms))
    tfidf[rows, columns] = counts * idf[columns]
    exact_components = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    ).Vh[:8, 1:]
    assert (
        np.linalg.svdvals(exact_components @ (vectors[1:] / idf[1:, None])).min() > 0.99
    )


def test_detects_injected_items_and_paraphrases_without_false_positives(
    spark, data_root
):
    sf_dir = data_root / "sf0.1"
    rng = random.Random(0)
    items = dict(
        zip(
            *pq.read_table(sf_dir / "benchmark.parquet").to_pydict().values(),
            strict=True,
        )
    )
    sample = pq.read_table(sf_dir / "documents.parquet")["text"][:1500].to_pylist()
    # Reversing the word order preserves the vocabulary but removes any existing contamination.
    tokenized_docs = [text.split()[::-1] for text in sample]
    injections = [(item_id, edit_rate) for edit_rate in (0, 0.25) for item_id in items]
    for tokens, (item_id, edit_rate) in zip(tokenized_docs, injections, strict=False):
        tokens.insert(
            rng.randrange(len(tokens) + 1),
            replace_random_words(
                rng, items[item_id].upper().replace("SS", "ß"), edit_rate
            ),
        )
    matches = find_contamination(
        documents(spark, map(" ".join, tokenized_docs)),
        spark.read.parquet(str(sf_dir / "benchmark.parquet")),
    )
    actual = set(collect_sorted_rows(matches, "doc_id", "item_id"))
    expected = [(doc_id, item_id) for doc_id, (item_id, _) in enumerate(injections)]
    assert actual <= set(expected)
    assert actual >= set(expected[: len(items)])
    assert len(actual) - len(items) >= 0.9 * len(items)


def test_retrieval_recall_against_exhaustive_search(spark, data_root):
    sf_dir = data_root / "sf0.01"
    rng = random.Random(1)
    items = pq.read_table(sf_dir / "benchmark.parquet")[:30]
    tokenized_docs = [
        text.split()[:60]
        for text in pq.read_table(sf_dir / "documents.parquet")["text"][
            :150
        ].to_pylist()
    ]
    for tokens in tokenized_docs:
        item = rng.choice(items["text"].to_pylist())
        tokens.insert(
            rng.randrange(len(tokens) + 1),
            replace_random_words(rng, item, rng.uniform(0, 0.35)),
        )
    docs = documents(spark, map(" ".join, tokenized_docs))
    benchmark = spark.createDataFrame(items)
    retrieved, exhaustive = (
        set(
            collect_sorted_rows(
                find_contamination(docs, benchmark, rules), "doc_id", "item_id"
            )
        )
        for rules in (ContaminationRules(), ContaminationRules(min_cosine=-2))
    )
    assert retrieved <= exhaustive
    assert len(retrieved) >= 0.9 * len(exhaustive) > 100


def contains_fuzzy_match(item, text):
    """Return whether any sliding window 1.5 times the item's length contains at least 70% of its words in order."""
    item, text = (
        np.array(re.findall(r"[^\W_]+", raw_text.lower())) for raw_text in (item, text)
    )
    if np.isin(item, text).mean() < 0.7:
        return False
    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(text, [""] * len(item)), len(item) * 3 // 2
    )
    dp = np.zeros((len(windows), windows.shape[1] + 1), int)
    for word in item:
        dp[:, 1:] = np.maximum.accumulate(
            np.maximum(dp[:, 1:], dp[:, :-1] + (windows == word)), axis=1
        )
    return dp.max() >= 0.7 * len(item)


def test_latent_only_search_recall_against_brute_force_scan(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr(
        decontamination,
        "ShortItems",
        lambda terms, _, idf: ShortItems(terms, [99] * len(terms), idf),
    )
    sf_dir = data_root / "sf0.1"
    rng = random.Random(3)
    items = (
        pq.read_table(sf_dir / "benchmark.parquet")
        .sort_by("item_id")["text"]
        .to_pylist()
    )
    tokenized_docs = [
        text.split()[:150]
        for text in pq.read_table(sf_dir / "documents.parquet")["text"][
            :600
        ].to_pylist()
    ]
    for doc_id, tokens in enumerate(tokenized_docs):
        tokens.insert(
            rng.randrange(len(tokens) + 1),
            replace_random_words(rng, items[doc_id % len(items)], rng.uniform(0, 0.3)),
        )
    texts = list(map(" ".join, tokenized_docs))
    expected = {
        (n, n % len(items))
        for n, text in enumerate(texts)
        if contains_fuzzy_match(items[n % len(items)], text)
    }
    matches = find_contamination(
        documents(spark, texts),
        spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA),
    )
    true_positives = expected & set(collect_sorted_rows(matches, "doc_id", "item_id"))
    print(f"recall {len(true_positives)} of {len(expected)}")
    assert len(true_positives) >= 0.9 * len(expected) > 450


def test_large_vocabulary_benchmark_is_searched_in_single_pass(spark, monkeypatch):
    calls = []
    original_search = decontamination._search
    monkeypatch.setattr(
        decontamination,
        "_search",
        lambda *args: calls.append(1) or original_search(*args),
    )
    rng = random.Random(4)
    items = [
        " ".join(f"word{rng.randrange(20 * MAX_COLUMNS)}" for _ in range(40))
        for _ in range(12_500)
    ]
    texts = [
        f"{make_text(seed, 50)} {items[200 * seed] * (seed < 30)} {make_text(-seed, 50)}"
        for seed in range(60)
    ]
    matches = find_contamination(
        documents(spark, texts),
        spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA),
    )
    assert collect_sorted_rows(matches, "doc_id", "item_id") == [
        (seed, 200 * seed) for seed in range(30)
    ]
    assert sum(map(len, items)) > 5_000_000 and len(calls) == 1


def test_detects_short_items_and_distinguishes_chance_matches(spark):
    # The questions and answers are synthetic.
    answer = " ".join(f"reason{i}" for i in range(17))
    items = [
        (1, "Why so blue?", answer),
        (2, "quux zorp blim fnord", None),
        (3, "ka", ""),
        (4, None, "snark boojum"),
    ]
    injections = [
        f"Why so blue? Because {answer}",
        "Quux, zorp, blim, fnord",
        "quux zorp blim and fnord",
        "snark boojum",
    ]
    texts = [
        f"{make_text(seed, 100)} {text} ka {make_text(-seed, 100)}"
        for seed, text in enumerate([*injections, "why so blue"])
    ]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, f"{ITEM_SCHEMA}, answer string")
    matches = find_contamination(docs, benchmark)
    assert collect_sorted_rows(
        matches.filter("specificity > 0.99"), "doc_id", "item_id"
    ) == [(0, 1), (1, 2), (3, 4)]
    assert collect_sorted_rows(
        matches.filter("specificity < 0.01"), "doc_id", "item_id"
    ) == [(doc_id, 3) for doc_id in range(5)]
    assert collect_sorted_rows(drop_contaminated(docs, benchmark), "doc_id") == [
        (2,),
        (4,),
    ]


def test_detects_all_short_items_in_long_documents(spark):
    rng = random.Random(2)
    items = [
        (seed, make_text(seed, length))
        for seed, length in enumerate([*range(5, 13)] * 60 + [*range(13, 32)])
    ]
    tokenized_docs = [make_text(1000 + seed, 200).split() for seed in range(600)]
    for tokens, (_, item) in zip(tokenized_docs, items, strict=False):
        tokens.insert(
            rng.choice([0, len(tokens), *rng.sample(range(len(tokens)), 6)]), item
        )
    matches = find_contamination(
        documents(spark, map(" ".join, tokenized_docs)),
        spark.createDataFrame(items, ITEM_SCHEMA),
    )
    assert collect_sorted_rows(matches, "doc_id", "item_id", "lcs_share") == [
        (seed, seed, 1) for seed, _ in items
    ]


def test_detects_items_in_unsegmented_scripts_and_typographic_quotes(spark):
    # The questions and surrounding texts are synthetic.
    items = [
        "哪一条河流经过这座古老的城市",
        "このまちをながれるかわはどれですか",
        "แม่น้ำสายใดไหลผ่านเมืองนี้",
        make_text(0, 5),
    ]
    texts = [
        f"老师问{items[0]}然后下课",
        f"せんせいは{items[1]}ときいた",
        f"ครูถามว่า{items[2]}แล้วก็ไป",
        f"“{items[3]}”",
    ]
    docs = documents(spark, texts + [make_text(seed, 50) for seed in range(1, 20)])
    matches = find_contamination(
        docs, spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    )
    assert collect_sorted_rows(matches, "doc_id", "item_id") == [
        (i, i) for i in range(4)
    ]


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    question = [f"q{i}" for i in range(30)]
    paraphrase = " ".join(
        f"other{i}" if i % 5 > 2 else word for i, word in enumerate(question)
    )
    benchmark = spark.createDataFrame(
        [(1, " ".join(question), "forty two")], f"{ITEM_SCHEMA}, answer string"
    )
    texts = [
        f"{paraphrase} It is forty-two.",
        f"{paraphrase} Nobody knows.",
        " ".join(question),
    ]
    docs = documents(spark, texts + [make_text(seed, 200) for seed in range(100)])
    assert collect_sorted_rows(
        find_contamination(docs, benchmark), "doc_id", "lcs_share", "answer_share"
    ) == [(0, 0.6, 1), (2, 1, 0)]


def test_handles_edge_case_rows_and_multi_block_benchmark(spark):
    short_item = make_text(1, 20)
    long_item = make_text(2, 300)
    benchmark = spark.createDataFrame(
        [(1, short_item), (None, long_item), (3, None), (4, "ka lo")], ITEM_SCHEMA
    )
    rows = [
        (1, short_item),
        (1, short_item),
        (None, short_item),
        (2, f"{make_text(3, 100_000)} {long_item}"),
        (3, None),
        (4, "ka lo"),
    ]
    docs = documents(spark, rows)
    matches = find_contamination(docs, benchmark, block_bytes=800)
    assert collect_sorted_rows(matches, "doc_id", "item_id") == [
        (1, 1),
        (1, 1),
        (2, 4),
        (2, None),
        (4, 4),
        (None, 1),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id") == [(3,), (4,), (None,)]


def test_only_per_block_matches_remain_on_disk(spark):
    items = [(seed, make_text(seed, 40)) for seed in range(4)]
    with scratch_space(spark):
        matches = find_contamination(
            documents(spark, items),
            spark.createDataFrame(items, ITEM_SCHEMA),
            block_bytes=700,
        )
        remaining_files = Path(urlparse(scratch_path(spark)).path).parent.rglob(
            "*.parquet"
        )
        assert {tuple(pq.read_schema(file).names) for file in remaining_files} == {
            tuple(matches.columns)
        }
        assert collect_sorted_rows(matches, "doc_id", "item_id") == [
            (seed, seed) for seed in range(4)
        ]


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []),
        spark.createDataFrame([(1, make_text(0, 20))], ITEM_SCHEMA),
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, ["text"]), spark.createDataFrame([], ITEM_SCHEMA)
        ).count()
        == 1
    )
