"""Benchmark decontamination using latent semantic retrieval.

Documents and benchmark items are split into overlapping passages and embedded in a shared latent space (``latent``).
Document passages with high cosine similarity to an item passage become candidates. Candidates are verified using the
word-level longest common subsequence (LCS), which tolerates substitutions, insertions and deletions, and the overlap
with the item's answer. Items shorter than a passage also get candidates from an exact search (``short_items``).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.llm.columns import valid_text
from wakeline.llm.keys import HashIndex
from wakeline.llm.latent import STRIDE, LatentSpace, Passages, fit_latent_space
from wakeline.llm.short_items import GROUP_ITEMS, ShortItems
from wakeline.llm.stages import checkpoint, checkpoint_result, exclude_doc_ids
from wakeline.llm.texts import ALPHANUMERIC, Texts, Words, iter_chunks
from wakeline.sources.tables import create_small_df

_FEW_WORDS = 5
_MIN_COMMON_WORDS = 9
# Number of hash buckets for out-of-vocabulary words. They cannot match, but contribute to passage length and topic.
_SHARED_TERMS = 1024
_COSINE_CELLS, _TILE_TARGETS = 1 << 20, 2048
_WIDE_SEPARATOR = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"
_UNSPACED_LETTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30fc}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    r"\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}]\p{M}*"
)
_MATCH = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "answer_share": pa.float64(),
        "specificity": pa.float64(),
    }
)


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for matching a benchmark item to a document window of up to 1.5 times the item's length.

    The window must be retrieved with a similarity of at least ``min_cosine`` in a ``rank``-dimensional space. Items
    shorter than a passage (32 words) are retrieved regardless of similarity. The window must then contain
    ``copy_share`` of the item's words in order, or ``paraphrase_share`` of them and ``answer_share`` of the answer.
    A paraphrase must also cover ``paraphrase_share`` of the item's TF-IDF weight, since common words align by chance.
    """

    rank: int = 192
    min_cosine: float = 0.55
    copy_share: float = 0.7
    paraphrase_share: float = 0.5
    answer_share: float = 0.5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    block_bytes: int = 1 << 23,
) -> DataFrame:
    """Return (doc_id, item_id, cosine, lcs_share, answer_share, specificity) for each item found in a document.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the last quarter of the text.
    Words are lowercased runs of letters and digits; in scripts written without spaces, such as Chinese, Japanese and
    Thai, each character is a word. Every item with at least one word is searched for, and documents are never
    truncated. An item with fewer than five words is concatenated with its answer, and must match exactly if it still
    has fewer than five. Such items can match by chance, which ``specificity`` quantifies: it is the probability that
    a corpus of the same words in random order would not contain the item.

    Rows on both sides are evaluated independently, so duplicate rows produce duplicate matches. Null ids are preserved.
    If several windows match, the highest-scoring one is reported; among perfect matches, the first one found.

    The benchmark is broadcast in blocks of about ``block_bytes``. Each block scans the texts once and their term ids
    three times. Texts are never shuffled, and only the matches are retained after a block is processed.
    """
    answer = valid_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        valid_text().alias("text"),
        answer.alias("answer"),
    )
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("text", "answer")))).first()[0] or 0
    )
    n_blocks = math.ceil(n_bytes / block_bytes)
    texts = docs.select(F.col("doc_id").cast("long"), valid_text().alias("text"))
    matches = create_small_df(docs.sparkSession, [], from_arrow_schema(_MATCH))
    for block_idx in range(n_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        ).toArrow()
        if (block := _prepare_search_items(block)).num_rows:
            search = partial(
                _search, texts, block.sort_by([("text", "ascending")]), rules
            )
            matches = matches.unionByName(checkpoint_result(docs.sparkSession, search))
    return matches


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    min_specificity: float = 0.5,
) -> DataFrame:
    """Drop rows whose ``doc_id`` is flagged by ``find_contamination``, ignoring chance matches. Null ids are kept."""
    return exclude_doc_ids(
        docs,
        find_contamination(docs, benchmark, rules).where(
            F.col("specificity") >= min_specificity
        ),
    )


def common_subsequence_length(first: Sequence, second: Sequence) -> int:
    """Return the LCS length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
    position_masks: dict = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for word in second:
        if matches := unmatched & position_masks.get(word, 0):
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(first) - unmatched.bit_count()


def _words(column: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(column, _WIDE_SEPARATOR, " ")
    return Texts.lowered(
        pc.replace_substring_regex(normalized, _UNSPACED_LETTER, r" \0 ")
    ).words(ALPHANUMERIC)


def _prepare_search_items(items: pa.Table) -> pa.Table:
    """Append the answer to very short item texts and drop items with no words."""
    texts, answers = (items[name].combine_chunks() for name in ("text", "answer"))
    is_short = np.diff(_words(texts).offsets) < _FEW_WORDS
    texts = pc.if_else(
        is_short, pc.binary_join_element_wise(texts, answers, " "), texts
    )
    return (
        items.drop_columns("text")
        .append_column("text", texts)
        .filter(np.diff(_words(texts).offsets) > 0)
    )


class _Vocabulary:
    """Maps words to term ids: 0 for padding, then the out-of-vocabulary buckets, then one id per benchmark word."""

    def __init__(self, *columns: pa.Array):
        hashes = np.unique(
            np.concatenate([_words(column).hashes for column in columns])
        )
        self._table = HashIndex(hashes.view(np.int64))
        self.n_terms = 1 + _SHARED_TERMS + len(hashes)

    def passages(self, column: pa.Array) -> Passages:
        words = _words(column)
        encoded = pa.array(words.hashes.view(np.int64)).dictionary_encode()
        unique_hashes = encoded.dictionary.to_numpy()
        terms = (1 + unique_hashes % _SHARED_TERMS).astype(
            np.min_scalar_type(self.n_terms)
        )
        in_vocab, vocab_indices = self._table.find(unique_hashes)
        terms[in_vocab] = 1 + _SHARED_TERMS + vocab_indices
        return Passages.cut(terms.take(encoded.indices), words.offsets)


class _Item(NamedTuple):
    item_id: int | None
    terms: list[int]
    answer: list[int]


class _Retriever:
    """Retrieves and verifies matches for one block of benchmark items, holding all the state a task needs."""

    def __init__(
        self,
        items: list[_Item],
        passages: Passages,
        space: LatentSpace,
        rules: ContaminationRules,
    ):
        self.items = items
        self.idf = space.idf.tolist()
        self.space = space
        self.rules = rules
        self.item_of, self.item_word = passages.locate()
        self.directions = space.directions(passages)
        terms = [items[item_idx].terms for item_idx in self.item_of]
        short_items = sorted(
            (len(ids), target)
            for target, ids in enumerate(terms)
            if len(ids) < 2 * STRIDE
        )
        self.short_groups = []
        for offset in range(0, len(short_items), GROUP_ITEMS):
            lengths, targets = zip(
                *short_items[offset : offset + GROUP_ITEMS], strict=True
            )
            group = ShortItems(
                [terms[target] for target in targets],
                list(map(self._needed, lengths)),
                space.idf,
            )
            self.short_groups.append((targets, group))

    def matches(self, passages: Passages) -> Iterator[tuple]:
        """Yield the document row index, item id and best scores for each matching (document, item) pair."""
        doc_indices, word_offsets = passages.locate()
        best_scores: dict[tuple[int, int], tuple[float, float, float]] = {}
        for passage_idx, target, cosine in self._candidates(passages):
            doc_idx = int(doc_indices[passage_idx])
            item_idx = int(self.item_of[target])
            start = int(word_offsets[passage_idx] - self.item_word[target])
            previous = best_scores.get((doc_idx, item_idx), ())
            if previous < (1, 1) and (
                scores := self._confirm(
                    self.items[item_idx], passages.terms(doc_idx), start
                )
            ):
                best_scores[doc_idx, item_idx] = max(
                    previous, (*scores, round(cosine, 3))
                )
        for (doc_idx, item_idx), (
            lcs_share,
            answer_share,
            cosine,
        ) in best_scores.items():
            yield doc_idx, self.items[
                item_idx
            ].item_id, cosine, lcs_share, answer_share, self._specificity(item_idx)

    def _specificity(self, item_idx: int) -> float:
        # Passages start every STRIDE words and overlap, so most words are counted in two passages.
        n_words = self.space.n_passages * STRIDE
        term_probs = (
            np.maximum(self.space.holders[self.items[item_idx].terms] / 2, 1) / n_words
        )
        return round(math.exp(-n_words * term_probs.prod()), 3)

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        embeddings = self.space.directions(passages)
        for target_offset in range(0, len(self.directions), _TILE_TARGETS):
            targets = self.directions[target_offset : target_offset + _TILE_TARGETS]
            for row_offset in range(
                0, len(embeddings), tile_rows := _COSINE_CELLS // len(targets)
            ):
                cosines = (
                    embeddings[row_offset : row_offset + tile_rows] @ targets.T
                ).ravel()
                hits = np.flatnonzero(cosines >= self.rules.min_cosine)
                rows, cols = np.divmod(hits, len(targets))
                yield from zip(
                    row_offset + rows,
                    target_offset + cols,
                    cosines[hits].tolist(),
                    strict=True,
                )
        for targets, group in self.short_groups:
            for row, item_idx in group.candidates(passages):
                yield row, targets[item_idx], float(
                    embeddings[row] @ self.directions[targets[item_idx]]
                )

    def _needed(self, length: int) -> int:
        """Return the minimum LCS length required to match an item of ``length`` words."""
        return max(
            math.ceil(self.rules.paraphrase_share * length),
            min(length, _MIN_COMMON_WORDS),
        )

    def _confirm(
        self, item: _Item, terms: np.ndarray, start: int
    ) -> tuple[float, float] | None:
        """Verify a candidate near word offset ``start``. Return (lcs_share, answer_share), or None if rejected."""
        length, rules = len(item.terms), self.rules
        min_lcs = self._needed(length)
        margin = 2 * STRIDE + length // 2
        region = terms[
            max(start - margin, 0) : max(start + length + margin + len(item.answer), 0)
        ].tolist()
        region_terms = set(region)
        if sum(term in region_terms for term in item.terms) < min_lcs:
            return None
        if common_subsequence_length(item.terms, region) < min_lcs:
            return None
        window_size = length if length < _FEW_WORDS else length * 3 // 2
        windows = (
            region[offset : offset + window_size]
            for offset in range(0, len(region), max(length // 8, 1))
        )
        lcs_length, best_window = max(
            (common_subsequence_length(item.terms, window), window)
            for window in windows
        )
        answer_share = self._weight_share(item.answer, region_terms)
        is_paraphrase = (
            self._weight_share(item.terms, set(best_window)) >= rules.paraphrase_share
        )
        is_copy = lcs_length >= rules.copy_share * length
        if lcs_length >= min_lcs and (
            is_copy or (is_paraphrase and answer_share >= rules.answer_share)
        ):
            return lcs_length / length, round(answer_share, 3)
        return None

    def _weight_share(self, terms: list[int], region_terms: set[int]) -> float:
        return sum(self.idf[term] for term in terms if term in region_terms) / sum(
            self.idf[term] for term in terms
        )


def _search(texts: DataFrame, block: pa.Table, rules: ContaminationRules) -> DataFrame:
    columns = [block[name].combine_chunks() for name in ("text", "answer")]
    vocabulary = _Vocabulary(*columns)
    questions, answers = map(vocabulary.passages, columns)
    items = []
    for row, item_id in enumerate(block["item_id"].to_pylist()):
        terms, answer = (
            np.trim_zeros(passages.terms(row)).tolist()
            for passages in (questions, answers)
        )
        items.append(_Item(item_id, terms, answer or terms[len(terms) * 3 // 4 :]))

    def encode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "terms": vocabulary.passages(chunk["text"]).to_arrow(),
                }
            )

    corpus = checkpoint(texts.mapInArrow(encode_terms, "doc_id long, terms binary"))
    retriever = _Retriever(
        items,
        questions,
        fit_latent_space(corpus, questions, vocabulary.n_terms, rules.rank),
        rules,
    )

    def retrieve_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "terms"):
            if matches := list(
                retriever.matches(
                    Passages.from_arrow(chunk["terms"], vocabulary.n_terms)
                )
            ):
                rows, *match_columns = map(list, zip(*matches, strict=True))
                yield pa.record_batch(
                    [chunk["doc_id"].take(rows), *match_columns], _MATCH
                )

    return corpus.mapInArrow(retrieve_matches, from_arrow_schema(_MATCH))
