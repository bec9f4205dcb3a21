"""All addresses, numbers and names in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict
from string import ascii_lowercase

import pytest

from tests.llm.corpus import documents, make_text, collect_sorted_rows
from wakeline.llm import personal_data, queries
from wakeline.llm.personal_data import TERM, DisclosureRules, sanitise


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    )
    return 16 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_entity_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+",
        "+1 (55",
        "255",
        "256",
        "0001",
        "1.2.3",
    ]
    fragments += [
        "\U0001f600",
        "é",
        "x",
        "\n",
        "4111 1111-1111 1111",
        "4111111111111112",
        "+44 20 7946 0000",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    ] + [None]
    spans_per_doc = (
        sanitise(documents(spark, texts))
        .toArrow()
        .sort_by("doc_id")["spans"]
        .to_pylist()
    )
    entities = [
        [(s["kind"], s["start"], s["end"]) for s in spans if s["kind"] != TERM]
        for spans in spans_per_doc
    ]
    assert entities == [reference_spans(text) for text in texts]


def test_generalises_or_redacts_identifying_terms_and_keeps_other_words(
    spark, either_size
):
    background_texts = [
        f"write to the market {make_text(seed, 10)}" for seed in range(200)
    ]
    texts = [
        "\U0001f600 Write to Marzipanek Quux at mq@example.org, QUUX",
        "the marzipanek quux MQ@example.org once",
        "Zyx 10.0.0.1 +1 4111111111111111@example.org",
    ]
    result = collect_sorted_rows(
        sanitise(documents(spark, texts + background_texts)), "doc_id", "text"
    )
    assert [text for _, text in result] == [
        "\U0001f600 Write to mar* [REMOVED] at [EMAIL], [REMOVED]",
        "the mar* [REMOVED] [EMAIL] once",
        "Zyx [IP] +1 [EMAIL]",
        *background_texts,
    ]


def test_everywhere_option_redacts_term_in_documents_without_its_entity(spark):
    background_texts = [
        f"the market sells {make_text(seed, 10)}" for seed in range(200)
    ] + [""]
    docs = documents(
        spark,
        [
            "Marzipanek mq@example.org",
            "mq@example.org marzipanek",
            "Marzipanek sells",
            *background_texts,
        ],
    )
    result = collect_sorted_rows(
        sanitise(docs, DisclosureRules(everywhere=True)), "doc_id", "text"
    )
    assert [text for _, text in result] == [
        "mar* [EMAIL]",
        "[EMAIL] mar*",
        "mar* sells",
        *background_texts,
    ]
    assert collect_sorted_rows(sanitise(docs), "doc_id", "text")[2] == (
        2,
        "Marzipanek sells",
    )


def test_terms_are_counted_and_redacted_regardless_of_distance_to_entity(
    spark, either_size
):
    filler = make_text(0, 60)

    def make_mentions(name, address, n_near, n_far):
        return [f"{name} {address} {filler}"] * n_near + [
            f"{name} {filler} {address}"
        ] * n_far

    def make_corpus(email_owner, ip_owner, email, ip):
        texts = (
            make_mentions(email_owner, email, 2, 3)
            + make_mentions(ip_owner, ip, 3, 1)
            + [f"market {filler}"] * 200
        )
        return [f"{text} #{i}" for i, text in enumerate(texts)]

    docs = documents(
        spark, make_corpus("Marzipanek", "Quux", "mq@example.org", "10.0.0.1")
    )
    result = collect_sorted_rows(sanitise(docs), "doc_id", "text")
    assert [text for _, text in result] == make_corpus(
        "mar*", "[REMOVED]", "[EMAIL]", "[IP]"
    )


def reference_term_spans(texts):
    """Yield each text's identifying term spans and replacements, computed from the definition of disclosure."""
    distinct_texts = set(texts)
    docs_by_entity = defaultdict(set)
    docs_by_term = defaultdict(set)
    for text in distinct_texts:
        for _, start, end in reference_spans(text):
            docs_by_entity[text[start:end]].add(text)
        for word in re.findall("[a-z]+", text):
            docs_by_term[word].add(text)
            docs_by_term[f"{word[:3]}*"].add(text)

    def is_identifying(term, text):
        doc_freq = max(
            len(term_docs)
            for word, term_docs in docs_by_term.items()
            if word.isalpha() and term in (word, f"{word[:3]}*")
        )
        for entity_docs in (docs for docs in docs_by_entity.values() if text in docs):
            n_cooccurrences = len(entity_docs & docs_by_term[term])
            prior = len(entity_docs) / (len(distinct_texts) + 1)
            if (
                n_cooccurrences >= 2
                and math.log(n_cooccurrences / doc_freq / prior) / -math.log(prior)
                >= 0.9
            ):
                return True
        return False

    def get_replacement(word, text):
        return (
            "[REMOVED]"
            if len(word) <= 3 or is_identifying(f"{word[:3]}*", text)
            else f"{word[:3]}*"
        )

    for text in texts:
        yield [
            (*match.span(), get_replacement(match[0], text))
            for match in re.finditer("[a-z]+", text)
            if is_identifying(match[0], text)
        ]


def test_term_spans_match_reference_implementation(spark):
    rng = random.Random(1)
    people = [
        ("".join(rng.choices("abcd", k=rng.randint(3, 5))), f"10.0.0.{i}")
        for i in range(40)
    ]
    address_lists = [rng.sample(people, rng.randint(1, 3)) for _ in range(90)]
    texts = [
        " and ".join(
            rng.choice([f"{name} {ip}"] * 3 + [name, ip]) for name, ip in entries
        )
        for entries in address_lists
    ]
    texts += rng.choices(texts, k=30)
    spans_per_doc = (
        sanitise(documents(spark, texts))
        .toArrow()
        .sort_by("doc_id")["spans"]
        .to_pylist()
    )
    terms = [
        [(s["start"], s["end"], s["replacement"]) for s in spans if s["kind"] == TERM]
        for spans in spans_per_doc
    ]
    assert terms == list(reference_term_spans(texts))
    assert {replacement[-1] for spans in terms for *_, replacement in spans} == {
        "*",
        "]",
    }


def make_address_lists(n_people, gaps):
    """Return 20 address lists, each with about half the people. ``gaps`` is the fraction of entries without a name."""
    rng = random.Random(2)
    people = [
        ("".join(rng.choices(ascii_lowercase, k=7)), f"10.0.{i // 256}.{i % 256}")
        for i in range(n_people)
    ]
    address_lists = [
        [person for person in people if rng.random() < 0.5] for _ in range(20)
    ]
    return [
        ", ".join(ip if rng.random() < gaps else f"{name} {ip}" for name, ip in entries)
        for entries in address_lists
    ]


@pytest.fixture
def rows_written(monkeypatch):
    """Record the row count of each checkpointed intermediate DataFrame."""
    counts = []
    original_checkpoint = personal_data.checkpoint

    def checkpoint_spy(df):
        checkpointed = original_checkpoint(df)
        counts.append(checkpointed.count())
        return checkpointed

    monkeypatch.setattr(personal_data, "checkpoint", checkpoint_spy)
    return counts


def test_overlapping_address_lists_checkpoint_few_rows_per_entry(spark, rows_written):
    texts = make_address_lists(1000, gaps=0)
    result = collect_sorted_rows(sanitise(documents(spark, texts)), "text")
    assert not any(re.search("[a-z]{4}|[0-9]", text) for (text,) in result)
    assert max(rows_written) < 5 * sum(len(text.split(",")) for text in texts)


def test_lists_with_missing_names_match_reference_when_split_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(personal_data, "_ENTITIES_PER_TASK", 8)
    texts = make_address_lists(100, gaps=0.15) + [
        make_text(seed, 5).replace("é", "e") for seed in range(100)
    ]
    texts += [" ".join(re.findall("[a-z]+", text)) for text in texts[:6]]
    spans_per_doc = (
        sanitise(documents(spark, texts))
        .toArrow()
        .sort_by("doc_id")["spans"]
        .to_pylist()
    )
    terms = [
        [(s["start"], s["end"], s["replacement"]) for s in spans if s["kind"] == TERM]
        for spans in spans_per_doc
    ]
    assert terms == list(reference_term_spans(texts))
    assert 0 < len(terms[0]) < len(re.findall("[a-z]+", texts[0]))


@pytest.mark.parametrize("share", [0, 1.1])
def test_rejects_out_of_range_disclosure_threshold(share):
    with pytest.raises(ValueError, match="share"):
        DisclosureRules(max_disclosure=share)


def test_duplicate_documents_cause_no_extra_redactions(spark):
    texts = ["Marzipanek wrote from 10.0.0.1"] * 30 + [
        make_text(seed, 10) for seed in range(100)
    ]
    result = collect_sorted_rows(sanitise(documents(spark, texts)), "doc_id", "text")
    assert [text for _, text in result] == [
        text.replace("10.0.0.1", "[IP]") for text in texts
    ]


def test_term_just_above_threshold_is_redacted_where_its_entities_occur(spark):
    # With 200 documents, a term in both of an entity's two scores 0.91 disclosure at document frequency 3, 0.85 at 4.
    rows = [
        (None, "Quux Zyx 10.0.0.1 10.0.0.2"),
        (1, "10.0.0.1 10.0.0.2 Quux Zyx"),
        (2, "Quux Zyx"),
        (3, "Zyx"),
    ]
    background_rows = [(seed, make_text(seed, 5)) for seed in range(4, 200)]
    result = collect_sorted_rows(
        sanitise(documents(spark, rows + background_rows)), "doc_id", "text"
    )
    assert result == [
        (1, "[IP] [IP] [REMOVED] Zyx"),
        *rows[2:],
        *background_rows,
        (None, "[REMOVED] Zyx [IP] [IP]"),
    ]


def test_handles_long_runs_many_entities_null_ids_and_duplicate_rows(spark):
    many_emails = " ".join(f"u{i}@example.org" for i in range(20_000))
    rows = [
        (1, "7" * 300_000),
        (2, "a" * 300_000 + "@ x@y" + ".z" * 50_000),
        (3, many_emails),
        (4, "1.1.1.1"),
        (4, "1.1.1.1"),
    ]
    result = sanitise(documents(spark, [*rows, (None, "2.2.2.2"), (5, None)]))
    sizes = result.selectExpr(
        "doc_id", "size(spans) AS n_spans", "length(text) AS n_chars"
    )
    expected = [
        (1, 0, 300_000),
        (2, 1, 300_009),
        (3, 20_000, 159_999),
        (4, 1, 4),
        (4, 1, 4),
        (5, 0, 0),
        (None, 1, 4),
    ]
    assert collect_sorted_rows(sizes, *sizes.columns) == expected


def test_query_returns_spans_without_python_udfs(spark, data_root, capsys):
    sf_dir = str(data_root / "sf0.001")
    result = queries.personal_data_spans(spark, sf_dir)
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    for row in result.join(
        queries.table(spark, sf_dir, "documents"), "doc_id"
    ).collect():
        expected = [":".join(map(str, span)) for span in reference_spans(row.text)]
        assert row.spans.split(f",{TERM}")[0] == ",".join(expected)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).isEmpty()
