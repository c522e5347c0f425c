"""Backtracking byte-pair encoding of a single word, in time linear in its length.

A token sequence is a valid BPE encoding if and only if every adjacent pair is a valid encoding of
its own text. This avoids replaying the merges: take the longest matching token that is compatible
with the previous one, backtrack to shorter tokens if there is none, and never revisit a failed position.
"""

import math
from collections.abc import Callable, Hashable, Mapping, Sequence

import ahocorasick

# Added to the code point of a word's last symbol when the vocabulary has an end-of-word suffix.
_END_OF_WORD_OFFSET = 0x1000


class BoundedCache(dict):
    """A cache that computes missing values, and is cleared on a miss once it has ``limit`` entries."""

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self._compute, self._limit = compute, limit

    def __missing__(self, key: Hashable):
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class MergePairs:
    """A mapping between token pairs and merged tokens. Pairs are packed as ``left * stride + right``."""

    def __init__(self, symbols: int, merges: int):
        self._symbols = symbols
        self.stride = symbols + merges
        self._parts: list[tuple[int, int] | None] = [None] * symbols
        self._merged: dict[int, int] = {}

    def merge(self, left: int, right: int) -> bool:
        """Register the pair as the next token; return False if earlier merges make it unreachable."""
        if is_reachable := self.stay_apart(pair := left * self.stride + right):
            self._merged[pair] = len(self._parts)
            self._parts.append((left, right))
        return is_reachable

    def stay_apart(self, pair: int) -> bool:
        """Check that no merge across the pair's boundary takes priority, undoing merges latest first.

        Ties go to the leftmost merge, so a boundary merge outranks the right token's but not the left's.
        """
        (left, right), rank_limit = divmod(pair, self.stride), math.inf
        while self._merged.get(left * self.stride + right, rank_limit) >= rank_limit:
            if max(left, right) < self._symbols:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


class MergeTable:
    """BPE merge rules indexed for encoding. Tokens are numbered internally in merge order."""

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str = "",
    ):
        self._marks_ends = bool(word_suffix)
        tokens = [token for token in ids if len(token.removesuffix(word_suffix)) == 1]
        patterns = [
            token if len(token) == 1 else _mark_end_of_word(token[0])
            for token in tokens
        ]
        token_to_index = {token: index for index, token in enumerate(tokens)}
        pairs = MergePairs(len(tokens), len(merges))
        unreachable = set()
        for left, right in merges:
            if any(
                part not in token_to_index and part not in unreachable
                for part in (left, right)
            ):
                raise ValueError(f"{left!r} and {right!r} are merged before they exist")
            part_indices = token_to_index.get(left), token_to_index.get(right)
            if None in part_indices or not pairs.merge(*part_indices):
                unreachable.add(left + right)
                continue
            token_to_index[left + right] = len(tokens)
            tokens.append(left + right)
            patterns.append(patterns[part_indices[0]] + patterns[part_indices[1]])

        self._ids = [ids[token] for token in tokens]
        self._lengths = list(map(len, patterns))
        self._shorter = _longest_prefixes(patterns)
        self._compatible = BoundedCache(pairs.stay_apart, 300_000)
        self._stride = pairs.stride
        # Aho-Corasick reports end positions, so scan in reverse to get start positions.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, pattern in enumerate(patterns):
            self._automaton.add_word(pattern[::-1], index)
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word, which must be non-empty and use only vocabulary symbols."""
        reversed_word = (
            _mark_end_of_word(word[-1]) if self._marks_ends else word[-1]
        ) + word[-2::-1]
        # Positions count back from the last symbol; the longest match at each is reported first.
        longest_matches = dict(reversed(list(self._automaton.iter(reversed_word))))
        lengths = self._lengths
        prefix_tokens = self._shorter
        compatible = self._compatible
        stride = self._stride
        tokens = []
        failed_positions = set()
        pos = len(word) - 1
        token = longest_matches[pos]
        while True:
            next_pos = pos - lengths[token]
            if next_pos not in failed_positions and (
                not tokens or compatible[tokens[-1] * stride + token]
            ):
                tokens.append(token)
                if next_pos < 0:
                    return [self._ids[token] for token in tokens]
                pos, token = next_pos, longest_matches[next_pos]
            elif (token := prefix_tokens[token]) is None:
                failed_positions.add(pos)
                token = tokens.pop()
                pos += lengths[token]


def _mark_end_of_word(symbol: str) -> str:
    return chr(ord(symbol) + _END_OF_WORD_OFFSET)


def _longest_prefixes(tokens: Sequence[str]) -> list[int | None]:
    """For each token, return the index of the longest token that is a proper prefix of it, or None."""
    token_to_index = {token: index for index, token in enumerate(tokens)}

    def find_longest_prefix(token: str) -> int | None:
        prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
        return next(
            (token_to_index[prefix] for prefix in prefixes if prefix in token_to_index),
            None,
        )

    return list(map(find_longest_prefix, tokens))
