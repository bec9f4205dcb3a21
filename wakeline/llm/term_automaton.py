"""Single-pass counting of multiple terms in a text, using an Aho-Corasick (1975) automaton.

Texts are normalised with a translation table that lowercases A to Z and maps every separator to a space. Each term is
padded with a space on both sides to enforce word boundaries, so ``art`` does not match in ``party``. Adjacent terms
share a space, which is safe because the automaton reports overlapping matches.
"""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import count_distinct, row_sums
from wakeline.llm.texts import ALPHANUMERIC, Texts

_DELIMITER = b" "
_NORMALIZATION_TABLE = bytes(
    value if ALPHANUMERIC[value] else ord(_DELIMITER) for value in range(256)
).lower()


class TermCounts(NamedTuple):
    """Sparse (row, term, count) entries sorted by row, and each row's term count including out-of-vocabulary terms."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def split_terms(text: bytes) -> list[bytes]:
    """Tokenise UTF-8 text into maximal runs of ASCII letters (lowercased), digits and non-ASCII characters."""
    return text.translate(_NORMALIZATION_TABLE).split()


class TermAutomaton:
    """A matcher for one or more distinct terms from ``split_terms``. Each term's id is its index in the input."""

    def __init__(self, terms: Sequence[bytes]):
        self.n_terms = len(terms)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(terms):
            self._automaton.add_word(
                _bytes_to_chars(_DELIMITER + term + _DELIMITER), term_id
            )
        self._automaton.make_automaton()

    def count(self, column: pa.Array) -> TermCounts:
        """Count term occurrences in a text column. Nulls are treated as empty strings."""
        texts = Texts.of(column).padded()
        normalized = texts.data.tobytes().translate(_NORMALIZATION_TABLE)
        matches = np.fromiter(
            itertools.chain.from_iterable(
                self._automaton.iter(_bytes_to_chars(normalized))
            ),
            np.int64,
        )
        ends, term_ids = matches[0::2], matches[1::2]
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(ends, texts.offsets))
        )
        entries, counts = count_distinct(rows * self.n_terms + term_ids)
        in_term = np.frombuffer(normalized + _DELIMITER, np.uint8) != ord(_DELIMITER)
        lengths = row_sums(in_term[1:] & ~in_term[:-1], texts.offsets, np.int64)
        return TermCounts(*np.divmod(entries, self.n_terms), counts, lengths)


def _bytes_to_chars(data: bytes) -> str:
    """Decode each byte to one character, since the automaton requires string input."""
    return data.decode("latin-1")
