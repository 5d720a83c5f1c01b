"""Prefix-free parsing (Boucher et al. 2019) and suffix sorting to a fixed depth.

A trigger is a fixed-width string selected by its content alone. A phrase runs from one trigger to
the end of the next. No phrase suffix that ends in a trigger is a proper prefix of another, so
corpus suffixes sort first by their phrase suffix and then by the rest of the parse.
"""

from dataclasses import dataclass

import numpy as np

from fairlake.llm.batches import rolling_hashes

_HASHED_BYTES = 8


@dataclass(frozen=True)
class PrefixFreeParser:
    """Prefix-free parser with triggers dense enough to compare all ``depth``-byte substrings.

    A window is a trigger if its minimum rolling hash is at the first or last position. Unlike
    hash-modulo selection, this guarantees a complete trigger in every ``depth``-byte substring.
    """

    depth: int

    def __post_init__(self):
        if self.depth < 2 * _HASHED_BYTES:
            raise ValueError(f"repeats must be at least {2 * _HASHED_BYTES} bytes long")

    @property
    def width(self) -> int:
        """Trigger length in bytes."""
        return (self.depth + _HASHED_BYTES) // 2

    @property
    def slack(self) -> int:
        """Number of bytes in a ``depth``-byte substring that lie outside its first trigger."""
        return self.depth - self.width

    def triggers(self, text: bytes) -> np.ndarray:
        """Return the trigger start offsets in ``text``, or none if it is shorter than ``depth``."""
        if len(text) < self.depth:
            return np.zeros(0, np.int64)
        hashes = rolling_hashes(text)
        window = self.width - _HASHED_BYTES + 1
        minima, covered = hashes, 1
        while covered < window:
            step = min(covered, window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return np.flatnonzero(
            (minima == hashes[: len(minima)]) | (minima == hashes[window - 1 :])
        )

    def repeated_suffixes(
        self,
        triggers: np.ndarray,
        prefixes: list[bytes],
        tails: list[bytes],
        counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes that start in the given phrases and find adjacent duplicates.

        Each entry is a phrase that occurs ``counts`` times with the same tail. It consists of a
        prefix (the bytes before the closing trigger), that trigger's numeric id, and the tail (the
        bytes added by the following phrases, limited by ``depth``). A suffix is identified by how
        far before the trigger it starts. Returns, per entry, the minimum and maximum distance at
        which the next ``depth`` bytes occur more than once. The maximum is -1 if none repeat.
        """
        prefix_sizes = np.array([len(prefix) for prefix in prefixes])
        tail_sizes = np.array([len(tail) for tail in tails])
        trigger_bytes = triggers.astype(">i8").view(np.uint8).reshape(-1, 8)
        padded_tails = self._matrix(tails)
        parse_order, lcp = _parse_suffix_array(trigger_bytes, padded_tails, tail_sizes)

        reversed_phrases = np.hstack(
            [trigger_bytes, self._matrix([prefix[::-1] for prefix in prefixes])]
        )
        _, unique_rows, phrase_ids = np.unique(
            _to_sort_keys(reversed_phrases, prefix_sizes),
            return_index=True,
            return_inverse=True,
        )
        ranks_by_distance = _dictionary_ranks(
            triggers[unique_rows],
            reversed_phrases[unique_rows, 8:],
            prefix_sizes[unique_rows],
        )

        min_dist = np.full(len(prefixes), self.slack)
        max_dist = np.full(len(prefixes), -1)
        for distance, phrase_ranks in enumerate(ranks_by_distance):
            min_tail_size = self.slack - distance
            tail_groups = np.cumsum(lcp < min_tail_size)
            is_long_enough = (prefix_sizes >= distance) & (tail_sizes >= min_tail_size)
            eligible = np.flatnonzero(is_long_enough[parse_order])
            ranks = phrase_ranks[phrase_ids[parse_order[eligible]]]
            rank_order = np.argsort(ranks, kind="stable")
            corpus_order = parse_order[eligible[rank_order]]
            equals_next = (np.diff(ranks[rank_order]) == 0) & (
                np.diff(tail_groups[eligible[rank_order]]) == 0
            )
            is_repeated = counts[corpus_order] > 1
            is_repeated[1:] |= equals_next
            is_repeated[:-1] |= equals_next
            repeats = corpus_order[is_repeated]
            min_dist[repeats], max_dist[repeats] = (
                np.minimum(min_dist[repeats], distance),
                distance,
            )
        return min_dist, max_dist

    def _matrix(self, strings: list[bytes]) -> np.ndarray:
        padded = b"".join(string.ljust(self.slack, b"\0") for string in strings)
        return np.frombuffer(padded, np.uint8).reshape(-1, self.slack)


def _to_sort_keys(padded: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode padded rows as scalar keys that sort in the same order as the original strings."""
    rows = np.hstack([padded, sizes.astype(">u4").view(np.uint8).reshape(-1, 4)])
    return rows.view(f"S{rows.shape[1]}").ravel()


def _parse_suffix_array(
    trigger_bytes: np.ndarray, tails: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parse's suffix array and the longest common prefix (LCP) array of its tails."""
    order = np.argsort(_to_sort_keys(np.hstack([trigger_bytes, tails]), sizes))
    mismatches = tails[order[1:]] != tails[order[:-1]]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), tails.shape[1])
    min_sizes = np.minimum(sizes[order[1:]], sizes[order[:-1]])
    return order, np.concatenate([[0], np.minimum(lcp, min_sizes)])


def _dictionary_ranks(
    triggers: np.ndarray, reversed_prefixes: np.ndarray, sizes: np.ndarray
):
    """Yield the dictionary's inverse suffix array, one suffix length at a time.

    Each step ranks the phrases by one more byte before the trigger, then by their previous rank.
    """
    ranks = np.unique(triggers, return_inverse=True)[1]
    yield ranks
    for distance in range(sizes.max()):
        active = np.flatnonzero(sizes > distance)
        keys = (
            reversed_prefixes[active, distance].astype(np.int64) * len(ranks)
            + ranks[active]
        )
        ranks[active] = np.unique(keys, return_inverse=True)[1]
        yield ranks
