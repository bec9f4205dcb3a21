"""Polynomial prefix hashes for batches of texts, based on Karp and Rabin (1987).

The prefix array stores ``H[i] = (c[0] + 1) + (c[1] + 1) * B + ... + (c[i - 1] + 1) * B**(i - 1)`` modulo a prime, for
code points ``c``. The hash of any span is then ``(H[end] - H[start]) / B**start``, which takes constant time and is
independent of the span's position. Two primes give a 62-bit hash. The bases are fixed so that hashes can be persisted
and compared across runs, which means they are not resistant to adversarial collisions.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wakeline.llm.texts import Texts

# Two primes below 2**31, and a primitive root of each.
PRIMES = (2_147_483_647, 2_147_483_579)
BASES = (950_706_376, 1_103_515_251)
PRIME_BITS = 31


@dataclass(frozen=True)
class PrefixHashes:
    """One prefix array per prime over concatenated texts. Text ``i`` is the span ``offsets[i]:offsets[i + 1]``.

    Modular reduction is expensive, so it is deferred until an entry is read unless int64 would overflow.
    """

    prefixes: np.ndarray
    inverse_powers: np.ndarray
    offsets: np.ndarray

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each span. Empty spans hash to 0."""
        hashes = np.zeros(len(starts), np.int64)
        for prefix, inverses, prime in zip(
            self.prefixes, self.inverse_powers, PRIMES, strict=True
        ):
            hashes = (
                hashes << PRIME_BITS
                | (prefix[ends] - prefix[starts]) % prime * inverses[starts] % prime
            )
        return hashes

    def common_extensions(
        self, left_starts: np.ndarray, right_starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest common extension for each pair of positions, capped at its limit."""

        def is_match(pairs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            left = left_starts[pairs]
            right = right_starts[pairs]
            return self.spans(left, left + lengths) == self.spans(
                right, right + lengths
            )

        return longest_match_lengths(is_match, limits)


class PrefixHasher:
    """Builds prefix arrays, caching the powers of the bases across chunks."""

    def __init__(self) -> None:
        self._powers = self._inverse_powers = np.ones((len(PRIMES), 1), np.int64)

    def build(self, *columns: pa.Array) -> PrefixHashes:
        """Build prefix hashes over the concatenated columns. Strings must be valid UTF-8; nulls count as empty."""
        code_points, offsets = Texts.of(pa.concat_arrays(columns)).code_points()
        while self._powers.shape[1] <= len(code_points):
            self._powers, self._inverse_powers = _extend_power_table(
                self._powers, 1
            ), _extend_power_table(self._inverse_powers, -1)
        symbols = code_points + 1
        prefixes = np.zeros((len(PRIMES), len(code_points) + 1), np.int64)
        may_overflow = int(symbols.max(initial=0)) * len(symbols) >> (63 - PRIME_BITS)
        for terms, powers, prime in zip(
            prefixes[:, 1:], self._powers, PRIMES, strict=True
        ):
            np.multiply(symbols, powers[: len(symbols)], out=terms)
            np.cumsum(terms % prime if may_overflow else terms, out=terms)
        return PrefixHashes(prefixes, self._inverse_powers, offsets)


def longest_match_lengths(
    is_match: Callable[[np.ndarray, np.ndarray], np.ndarray], limits: np.ndarray
) -> np.ndarray:
    """Run a vectorised binary search for each pair's largest length in [0, limit] with ``is_match(pairs, lengths)``."""
    low = np.zeros(len(limits), np.int64)
    high = limits.astype(np.int64)
    while len(pairs := np.flatnonzero(low < high)):
        mid = (low[pairs] + high[pairs] + 1) // 2
        matched = is_match(pairs, mid)
        low[pairs[matched]], high[pairs[~matched]] = mid[matched], mid[~matched] - 1
    return low


def _extend_power_table(table: np.ndarray, sign: int) -> np.ndarray:
    """Double the length of a table of ``base ** (sign * exponent)`` modulo each prime."""
    factors = [
        [pow(base, sign * table.shape[1], prime)]
        for base, prime in zip(BASES, PRIMES, strict=True)
    ]
    return np.hstack([table, table * factors % np.array(PRIMES)[:, None]])
