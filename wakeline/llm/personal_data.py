"""Detect and redact personal data (PII) using only built-in DataFrame functions.

Regular expressions detect the protected entities: email addresses, IP addresses, card numbers and phone numbers.
Redacting them is not enough if another word in the text, such as a rare name, identifies one. Following Sanchez and
Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016), a term's *disclosure* is the
fraction of an entity's information content that it reveals:

    PMI(entity; term) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

Probabilities are estimated from distinct texts across the corpus, since duplicates add no evidence. A term at or
above the threshold is generalised to its stem (a short prefix) if the stem is below it, and removed otherwise.

A document such as a contact directory can contain thousands of names and addresses, so term-entity pairs are pruned
rather than fully enumerated. Terms with identical document sets are evaluated as a group, as are entities. A term with
the same document set as an entity skips pairing entirely. For the rest, bitmap sketches of both document sets give an
upper bound on co-occurrence, and only pairs that could reach the threshold are materialised and counted. These
optimisations do not affect the results.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.columns import valid_text
from wakeline.llm.stages import checkpoint, semi_join_keys, salted_left_join
from wakeline.operators.joins import salted_join

TERM = "term"
_LETTERS, _NOT_LETTERS = r"\p{L}+", r"\P{L}+"
_STEM_LETTERS = 3
_SKETCH_WORDS, _WORD_BITS = 4, 64
_ENTITIES_PER_TASK = 1024
_OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_digit(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)


@dataclass(frozen=True)
class _EntityType:
    """Entity detection rule: ``hint`` is a pre-filter regex, and matches of ``pattern`` must pass ``is_valid``."""

    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds don't change the matches. They prevent quadratic backtracking and stack
# overflows on long inputs.
KINDS = {
    "email": _EntityType(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": _EntityType(
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"),
    ),
    "card": _EntityType("[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": _EntityType(
        r"\+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
}


@dataclass(frozen=True)
class DisclosureRules:
    """Disclosure thresholds. A term reveals an entity if they co-occur, at any distance, in at least ``min_documents``
    distinct texts and its disclosure is at least ``max_disclosure``. A single co-occurrence is insufficient evidence.

    By default, a revealing term is replaced only in documents that mention the entity. Set ``everywhere`` to replace
    it in all documents, for corpora whose readers may already know the entity and search for related information.
    """

    max_disclosure: float = 0.9
    min_documents: int = 2
    everywhere: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.max_disclosure <= 1:
            raise ValueError(
                f"Disclosure is a share, so its threshold must be above 0 and at most 1: {self}"
            )

    def discloses(self, n_texts: int, n_both: Column, n_entity: Column) -> Column:
        """Return whether a term reveals an entity. Reads the term's document frequency from the ``n_term`` column."""
        information_content = F.log((n_texts + 1) / n_entity)
        pmi = information_content + F.log(n_both / F.col("n_term"))
        return (n_both >= self.min_documents) & (
            pmi >= self.max_disclosure * information_content
        )


def sanitise(docs: DataFrame, rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """Redact personal data, returning ``doc_id``, ``spans`` and the sanitised ``text`` for each row.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points (end exclusive) and a ``replacement``. Spans
    are sorted by kind (email, ip, card, phone, term), then start, and may overlap across kinds. By default a document
    is sanitised only for the entities it mentions, so one with no entities is returned unchanged. IDs are ignored:
    rows with identical text count as one document and get the same result. Texts are never truncated.
    """
    texts = docs.select("doc_id", valid_text().alias("text"))
    may_contain_pii = F.col("text").rlike("[0-9@]")
    candidates = checkpoint(
        texts.filter(may_contain_pii).withColumn(
            "mentions", _find_entity_mentions(F.col("text"))
        )
    )
    pii_docs = candidates.filter(F.size("mentions") > 0)
    clean_docs = texts.filter(~may_contain_pii).union(
        candidates.filter(F.size("mentions") == 0).drop("mentions")
    )

    replacements = _find_revealing_terms(texts, pii_docs, rules).groupBy("owner")
    replacements = replacements.agg(
        F.map_from_entries(F.collect_list(F.struct("term", "replacement"))).alias(
            "terms"
        )
    )
    if rules.everywhere:
        return _redact_texts(
            pii_docs.unionByName(clean_docs.withColumn("mentions", F.array())),
            replacements,
        )
    return _redact_texts(pii_docs, replacements).unionByName(
        clean_docs.withColumn("spans", F.array())
    )


def _document_key() -> Column:
    """Return the content hash that identifies a document, aliased as ``owner``."""
    return F.xxhash64("text").alias("owner")


def _redact_texts(texts: DataFrame, replacements: DataFrame) -> DataFrame:
    """Build spans for each text's entity ``mentions`` and revealing terms, then apply their replacements."""
    joined = salted_left_join(
        texts.select("*", _document_key()), checkpoint(replacements), "owner"
    )
    entity_spans = F.transform("mentions", lambda mention: mention.dropFields("entity"))
    term_spans = F.when(
        F.col("terms").isNotNull(), _term_spans(F.col("text"), F.col("terms"))
    ).otherwise(F.array())
    with_spans = joined.select(
        "doc_id", F.concat(entity_spans, term_spans).alias("spans"), "text"
    )
    return with_spans.withColumn("text", _replace_spans(F.col("text"), F.col("spans")))


def _find_revealing_terms(
    texts: DataFrame, pii_docs: DataFrame, rules: DisclosureRules
) -> DataFrame:
    """Return an (owner, term, replacement) row for each revealing term to replace in a document."""
    words, n_texts = _count_words(texts)
    entity_sets, entities = _find_recurring_entities(pii_docs, rules)
    entity_docs = (
        pii_docs.select(_document_key(), "text")
        .distinct()
        .join(entities, "owner", "left_semi")
    )
    terms = _find_candidate_terms(words, entity_docs, entity_sets, n_texts, rules)
    revealing = _find_revealing_groups(
        terms.filter(~F.col("has_twin")), entities, n_texts, rules
    )
    flagged = terms.filter("has_twin").unionByName(
        terms.join(revealing, revealing.columns, "left_semi")
    )
    if rules.everywhere:
        doc_terms = _with_stems(
            texts.select(
                _document_key(), F.explode(_distinct_terms(F.col("text"))).alias("term")
            )
        )
        flagged = semi_join_keys(
            doc_terms, checkpoint(flagged.select("term").distinct())
        ).distinct()
    flagged = flagged.select("owner", "term")

    is_stem = F.col("term").endswith("*")
    stem_is_flagged = F.max(is_stem).over(
        Window.partitionBy("owner", _stem(F.col("term")))
    )
    generalised = F.when(
        ~stem_is_flagged & (F.length("term") > _STEM_LETTERS), _stem(F.col("term"))
    )
    return flagged.withColumn("replacement", generalised.otherwise("[REMOVED]")).filter(
        ~is_stem
    )


def _find_revealing_groups(
    terms: DataFrame, entities: DataFrame, n_texts: int, rules: DisclosureRules
) -> DataFrame:
    """Return an (owner, group) row for each term group that reveals an entity in that document."""
    n_entity, n_docs, term_sketch, entity_sketch = map(
        F.col, ("n_entity", "n_owners", "sketch", "entity_sketch")
    )
    max_overlap = F.least(
        n_docs - _count_bits_only_in(term_sketch, entity_sketch),
        n_entity - _count_bits_only_in(entity_sketch, term_sketch),
    )
    groups = terms.select("owner", "group", "n_term", n_docs, term_sketch).distinct()
    pairs = salted_join(groups, entities, ["owner"], _ENTITIES_PER_TASK)
    pair_cols = ["entity", "group", "n_entity", "n_term"]
    pairs = checkpoint(
        pairs.filter(rules.discloses(n_texts, max_overlap, n_entity)).select(
            "owner", *pair_cols
        )
    )
    pair_counts = pairs.groupBy(*pair_cols).agg(F.count("*").alias("n_both"))
    revealing = checkpoint(
        pair_counts.filter(rules.discloses(n_texts, F.col("n_both"), n_entity)).select(
            "entity", "group"
        )
    )
    return semi_join_keys(pairs, revealing).select("owner", "group").distinct()


def _summarise_document_sets(rows: DataFrame, key: str) -> DataFrame:
    """Aggregate distinct (owner, key) rows into a document count (``n_owners``), ``digest`` and ``sketch`` per key.

    Each document sets one bit of the sketch, so a bit missing from another set's sketch implies a missing document.
    """
    doc_hash = F.xxhash64("owner")
    word_index = F.pmod(F.shiftright(doc_hash, _WORD_BITS // 2), _SKETCH_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(doc_hash, _WORD_BITS).cast("int")
    )
    sketch = F.array(
        *(
            F.bit_or(F.when(word_index == i, bit_mask).otherwise(0))
            for i in range(_SKETCH_WORDS)
        )
    )
    return rows.groupBy(key).agg(
        F.count("*").alias("n_owners"),
        F.bit_xor(doc_hash).alias("digest"),
        sketch.alias("sketch"),
    )


def _count_bits_only_in(sketch: Column, other: Column) -> Column:
    return sum(
        F.bit_count(sketch[i].bitwiseAND(F.bitwise_not(other[i])))
        for i in range(_SKETCH_WORDS)
    )


def _find_recurring_entities(
    pii_docs: DataFrame, rules: DisclosureRules
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct document sets of recurring entities, and one row per document in each set.

    Entities with identical document sets have the same revealing terms, so only the lowest entity hash is kept.
    """
    mentions = checkpoint(
        pii_docs.select(
            _document_key(), F.explode("mentions.entity").alias("entity")
        ).distinct()
    )
    recurring = _summarise_document_sets(mentions, "entity").filter(
        F.col("n_owners") >= rules.min_documents
    )
    entity_sets = checkpoint(
        recurring.groupBy("n_owners", "digest", "sketch").agg(
            F.min("entity").alias("entity")
        )
    )
    canonical = entity_sets.select(
        "entity",
        F.col("n_owners").alias("n_entity"),
        F.col("sketch").alias("entity_sketch"),
    )
    return entity_sets, checkpoint(
        salted_left_join(mentions, canonical, "entity").filter(
            F.col("n_entity").isNotNull()
        )
    )


def _count_words(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return (term, n_term) document frequencies and the number of distinct texts.

    An empty sentinel term is appended to every text, so its frequency gives the total.
    """
    doc_terms = (
        texts.select("text")
        .distinct()
        .select(
            F.explode(F.array_append(_distinct_terms(F.col("text")), "")).alias("term")
        )
    )
    counts = checkpoint(doc_terms.groupBy("term").agg(F.count("*").alias("n_term")))
    (n_texts,) = (
        counts.filter(F.col("term") == "").agg(F.zeroifnull(F.sum("n_term"))).first()
    )
    return counts.filter(F.col("term") != ""), n_texts


def _find_candidate_terms(
    words: DataFrame,
    entity_docs: DataFrame,
    entity_sets: DataFrame,
    n_texts: int,
    rules: DisclosureRules,
) -> DataFrame:
    """Return a row for each word or stem that could reveal an entity, per document in ``entity_docs``.

    A term's disclosure is highest for an entity that occurs in exactly the same subset of ``entity_docs``. Terms below
    the threshold even in that case are pruned. If such an entity exists (``has_twin``), the term is revealing in all
    of those documents. Terms in the same ``group`` have identical document sets and counts.
    """
    term = F.explode(_distinct_terms(F.col("text"))).alias("term")
    n_docs = F.col("n_owners")
    # A stem's most frequent word gives a lower bound on its document frequency, so this errs on the side of removal.
    counts = words.union(words.groupBy(_stem(F.col("term"))).agg(F.max("n_term")))
    doc_terms = checkpoint(_with_stems(entity_docs.select("owner", term)).distinct())
    candidates = (
        _summarise_document_sets(doc_terms, "term")
        .join(counts, "term")
        .filter(rules.discloses(n_texts, n_docs, n_docs))
    )
    candidates = candidates.join(
        entity_sets.drop("sketch"), ["n_owners", "digest"], "left"
    ).select(
        "term",
        "n_term",
        n_docs,
        "sketch",
        F.xxhash64("digest", n_docs, "n_term").alias("group"),
        F.col("entity").isNotNull().alias("has_twin"),
    )
    return checkpoint(
        salted_left_join(doc_terms, checkpoint(candidates), "term").filter(
            F.col("n_term").isNotNull()
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated only once, even if ``body`` references it multiple times."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in O(log n) passes."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(x, F.get(acc, i - stride))
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1))), array, scan_step
        )

    return _let(values, scan)


def _map_matches(text: Column, pattern: str, map_fn: Callable[..., Column]) -> Column:
    """Apply ``map_fn(value, start, end)`` to each regex match and drop null results.

    Offsets are derived from the lengths of the matches and the gaps between them.
    """

    def map_all(values: Column, gaps: Column) -> Column:
        def map_match(end: Column, i: Column) -> Column:
            value = F.get(values, i)
            return map_fn(value, end - F.length(value), end)

        segment_lengths = F.transform(
            values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )
        return F.array_compact(
            F.transform(_scan(segment_lengths, lambda a, b: a + b), map_match)
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    return _let(
        values,
        lambda values: _let(F.split(text, pattern), lambda gaps: map_all(values, gaps)),
    )


def _span_fields(
    kind: str, start: Column, end: Column, replacement: Column
) -> list[Column]:
    return [
        F.lit(kind).alias("kind"),
        start.alias("start"),
        end.alias("end"),
        replacement.alias("replacement"),
    ]


def _find_entity_mentions(text: Column) -> Column:
    """Return the spans of all entities, each with a hash of its normalised value."""

    def find_mentions(name: str, kind: _EntityType) -> Column:
        def build_mention(value: Column, start: Column, end: Column) -> Column:
            entity = F.xxhash64(
                F.lit(name),
                _extract_digits(value) if name in ("card", "phone") else F.lower(value),
            )
            span = _span_fields(name, start, end, F.lit(f"[{name.upper()}]"))
            return F.when(kind.is_valid(value), F.struct(*span, entity.alias("entity")))

        return F.when(
            text.rlike(kind.hint), _map_matches(text, kind.pattern, build_mention)
        ).otherwise(F.array())

    return F.concat(*(find_mentions(name, kind) for name, kind in KINDS.items()))


def _stem(term: Column) -> Column:
    return F.concat(F.left(term, F.lit(_STEM_LETTERS)), F.lit("*"))


def _with_stems(rows: DataFrame) -> DataFrame:
    return rows.withColumn("term", F.explode(F.array("term", _stem(F.col("term")))))


def _distinct_terms(text: Column) -> Column:
    """Return the distinct lowercased words in a text."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), _NOT_LETTERS)), "")


def _term_spans(text: Column, replacements: Column) -> Column:
    def build_span(word: Column, start: Column, end: Column) -> Column:
        replacement = F.try_element_at(replacements, F.lower(word))
        return F.when(
            replacement.isNotNull(),
            F.struct(*_span_fields(TERM, start, end, replacement)),
        )

    return _map_matches(text, _LETTERS, build_span)


def _replace_spans(text: Column, spans: Column) -> Column:
    """Apply each span's replacement to the text, skipping spans that are nested within others.

    The text is sliced as UTF-32, whose fixed width avoids scanning from the start to find each offset.
    """

    def build_text(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.substring(utf32, 4 * start + 1, 4 * (end - start)), "UTF-32"
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["end"] > prev_end,
                F.concat(slice_text(prev_end, span["start"]), span["replacement"]),
            )

        tail = slice_text(F.array_max(max_ends), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), tail
        )

    def with_sort_key(span: Column) -> Column:
        return F.struct(span["start"], -span["end"], span.alias("span"))

    def apply_spans(sorted_spans: Column) -> Column:
        max_ends = _scan(sorted_spans["end"], F.greatest)
        return _let(
            F.encode(text, "UTF-32"),
            lambda utf32: _let(
                max_ends, lambda ends: build_text(utf32, sorted_spans, ends)
            ),
        )

    sorted_spans = F.sort_array(F.transform(spans, with_sort_key))["span"]
    return F.when(F.size(spans) > 0, _let(sorted_spans, apply_spans)).otherwise(text)
