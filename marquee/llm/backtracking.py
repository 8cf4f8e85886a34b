"""Linear-time byte-pair encoding of a single pre-token, without applying the merges one by one.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*: encoding their
concatenation returns the same two tokens. Each text has exactly one such sequence, so the encoder greedily takes the
longest token compatible with the previous one and backtracks when there is none. Dead-end positions are never retried.
"""

from collections.abc import Sequence

import ahocorasick

from marquee.llm.batches import MemoCache

_TABLE_BYTES = 32 << 20
_NONE = -1


class BacktrackingEncoder:
    """BPE encoder that numbers tokens by rank: first the characters of `alphabet`, then one token per merge."""

    def __init__(
        self, alphabet: Sequence[str], merges: Sequence[tuple[int, int]]
    ) -> None:
        self._letters = len(alphabet)
        self._parts = [(_NONE, _NONE)] * len(alphabet) + list(merges)
        self._size = len(self._parts)
        self._merged = {
            left * self._size + right: token
            for token, (left, right) in enumerate(merges, len(alphabet))
        }
        self._compatible = MemoCache(
            lambda pair: self._stay_apart(*divmod(pair, self._size), self._size),
            _TABLE_BYTES,
        )

        token_strings = list(alphabet)
        reachable = [True] * len(alphabet)
        for token, (left, right) in enumerate(merges, len(alphabet)):
            token_strings.append(token_strings[left] + token_strings[right])
            reachable.append(
                reachable[left]
                and reachable[right]
                and self._stay_apart(left, right, token)
            )
        self._lengths = [len(token_string) for token_string in token_strings]
        self._matcher = ahocorasick.Automaton()
        for token, token_string in enumerate(token_strings):
            if reachable[token]:
                self._matcher.add_word(token_string, (len(token_string) - 1, token))
        self._shorter = [
            self._longest_proper_prefix(token_string) for token_string in token_strings
        ]
        self._matcher.make_automaton()

    def _longest_proper_prefix(self, token_string: str) -> int:
        for length in range(len(token_string) - 1, 0, -1):
            if match := self._matcher.get(token_string[:length], None):
                return match[1]
        return _NONE

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge with a rank below `rank_limit` crosses the boundary between two tokens.

        Undoes the merges at the boundary in descending rank order. For equal ranks, the leftmost merge applies first.
        """
        while self._merged.get(left * self._size + right, rank_limit) >= rank_limit:
            if left < self._letters and right < self._letters:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def encode(self, piece: str) -> list[int]:
        """Encode a pre-token whose characters are all in the alphabet."""
        lengths = self._lengths
        prefix_tokens = self._shorter
        compatible = self._compatible
        vocab_size = self._size
        longest_match = [0] * (len(piece) + 1)
        for match_end, (span, token) in self._matcher.iter(piece):
            longest_match[match_end - span] = token

        tokens = []
        position = 0
        piece_length = len(piece)
        token = longest_match[0]
        while position < piece_length:
            end = position + lengths[token]
            if longest_match[end] != _NONE and (
                not tokens or compatible[tokens[-1] * vocab_size + token]
            ):
                tokens.append(token)
                position, token = end, longest_match[end]
            elif prefix_tokens[token] != _NONE:
                token = prefix_tokens[token]
            else:
                longest_match[position] = _NONE
                token = tokens.pop()
                position -= lengths[token]
        return tokens
