"""Byte-pair encoding of words by dynamic programming over their prefixes.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible,
meaning that the pair's text encodes to exactly those two tokens. Among the tokens that are suffixes
of a prefix, only one is therefore compatible with the last token of the preceding prefix. That
token is stored for every prefix, and its length serves as a backpointer to the previous token.
"""

from functools import cached_property, lru_cache

import numpy as np
import pandas as pd

NO_TOKEN = -1
_TOKEN_ID_BITS = 24
_NO_MERGE_RANK = 1 << 30
_LONG_WORD_THRESHOLD = 256


class SuffixAutomaton:
    """Suffix automaton over a vocabulary, used to find the tokens that are suffixes of the input.

    A cursor consists of a state and the length of the longest suffix that is a substring of some
    token. Each token is the longest string of its state; suffix links lead to shorter tokens.
    """

    def __init__(self, token_symbols: dict[int, tuple[int, ...]], vocab_size: int):
        edges, link, max_len = [{}], [NO_TOKEN], [0]

        def add_state(length: int, state_edges: dict[int, int], state_link: int) -> int:
            edges.append(state_edges)
            link.append(state_link)
            max_len.append(length)
            return len(edges) - 1

        def get_or_clone_target(state: int, symbol: int) -> int:
            target = edges[state][symbol]
            if max_len[target] == max_len[state] + 1:
                return target
            clone = link[target] = add_state(
                max_len[state] + 1, dict(edges[target]), link[target]
            )
            while state != NO_TOKEN and edges[state].get(symbol) == target:
                edges[state][symbol] = clone
                state = link[state]
            return clone

        def extend(state: int, symbol: int) -> int:
            if symbol in edges[state]:
                return get_or_clone_target(state, symbol)
            new_state = add_state(max_len[state] + 1, {}, 0)
            while state != NO_TOKEN and symbol not in edges[state]:
                edges[state][symbol] = new_state
                state = link[state]
            if state != NO_TOKEN:
                link[new_state] = get_or_clone_target(state, symbol)
            return new_state

        token_by_state = {}
        for token, symbols in token_symbols.items():
            state = 0
            for symbol in symbols:
                state = extend(state, symbol)
            token_by_state[state] = token

        self.link = np.array(link, np.int32)
        self.longest = np.array(max_len, np.int32)
        self.keys = pd.Index(
            [
                src << _TOKEN_ID_BITS | sym
                for src, out in enumerate(edges)
                for sym in out
            ]
        )
        self.targets = np.array(
            [dst for out in edges for dst in out.values()], np.int32
        )
        self.longest_token = np.full(len(edges), NO_TOKEN, np.int32)
        self.shorter_token = np.full(vocab_size, NO_TOKEN, np.int32)
        for state in np.argsort(self.longest)[1:].tolist():
            suffix_token = self.longest_token[link[state]]
            self.longest_token[state] = token_by_state.get(state, suffix_token)
            if state in token_by_state:
                self.shorter_token[token_by_state[state]] = suffix_token

    def read(
        self, states: np.ndarray, match_lengths: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Advance each cursor by one symbol and return states, match lengths and longest tokens."""
        states = states.astype(np.int64)
        match_lengths = match_lengths + 1
        pending = np.arange(len(states))
        while len(pending):
            edge_idx = self.keys.get_indexer(
                states[pending] << _TOKEN_ID_BITS | symbols[pending]
            )
            found = edge_idx != NO_TOKEN
            states[pending[found]] = self.targets[edge_idx[found]]
            pending = pending[~found]
            states[pending] = self.link[states[pending]]
            match_lengths[pending] = self.longest[states[pending]] + 1
        match_states = np.where(
            match_lengths == self.longest[states], states, self.link[states]
        )
        return states, match_lengths, self.longest_token[match_states]


class MergeTable:
    """BPE encoder built from base token ids and ``(left, right, merged)`` merges in priority order."""

    def __init__(
        self, alphabet: list[int], merges: list[tuple[int, int, int]], vocab_size: int
    ):
        lefts, rights, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self.pairs = pd.Index(lefts << _TOKEN_ID_BITS | rights)
        self.rank, self.left, self.right = np.full((3, vocab_size), NO_TOKEN)
        ranks = np.arange(len(merges))
        self.rank[merged], self.left[merged], self.right[merged] = ranks, lefts, rights
        out_of_order = np.maximum(self.rank[lefts], self.rank[rights]) >= ranks
        if out_of_order.any() or (self.rank[merged] != ranks).any():
            raise ValueError(
                "each token must come from one merge, after those of its parts"
            )

        # A token whose own text encodes differently is never emitted, so it must not be matched.
        token_symbols = {symbol: (symbol,) for symbol in alphabet}
        for (left, right, token), is_valid in zip(
            merges, self.compatible(lefts, rights, ranks)
        ):
            if is_valid and left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        self.length = np.zeros(vocab_size, np.int64)
        self.length[list(token_symbols)] = [
            len(symbols) for symbols in token_symbols.values()
        ]
        self.automaton = SuffixAutomaton(token_symbols, vocab_size)

    def compatible(
        self, first: np.ndarray, second: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary of each token pair.

        The merges that built the tokens are undone in reverse order. At each step, the sub-tokens
        adjacent to the boundary must not merge earlier than the merge that was just undone.
        """
        result = np.zeros(len(first), bool)
        pending = np.arange(len(first))
        while len(pending):
            boundary_rank = self.pairs.get_indexer(first << _TOKEN_ID_BITS | second)
            is_valid = (boundary_rank == NO_TOKEN) | (boundary_rank >= rank_limit)
            first_rank = self.rank[first]
            second_rank = self.rank[second]
            is_base_pair = (first_rank == NO_TOKEN) & (second_rank == NO_TOKEN)
            result[pending[is_valid & is_base_pair]] = True
            # Merges of equal rank are applied left to right.
            split_first = first_rank > second_rank
            remaining = np.flatnonzero(is_valid & ~is_base_pair)
            rank_limit = np.where(split_first, first_rank, second_rank + 1)[remaining]
            first = np.where(split_first, self.right[first], first)[remaining]
            second = np.where(split_first, second, self.left[second])[remaining]
            pending = pending[remaining]
        return result

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words and return the tokens and each word's token offsets."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        last_tokens = np.empty(len(symbols), np.int32)
        is_token_end = np.zeros(len(symbols), bool)

        is_short = (lengths > 0) & (lengths <= _LONG_WORD_THRESHOLD)
        self._fill_side_by_side(
            last_tokens, symbols, starts[is_short], lengths[is_short]
        )
        start = starts[is_short]
        pos = offsets[1:][is_short] - 1
        while len(pos):
            is_token_end[pos] = True
            pos = pos - self.length[last_tokens[pos]]
            in_word = pos >= start
            start, pos = start[in_word], pos[in_word]

        for word_idx in np.flatnonzero(lengths > _LONG_WORD_THRESHOLD):
            start = offsets[word_idx]
            stop = offsets[word_idx + 1]
            last_tokens[start:stop] = self._last_tokens(symbols[start:stop].tolist())
            while stop > start:
                is_token_end[stop - 1] = True
                stop -= self.length[last_tokens[stop - 1]]

        token_ends = np.flatnonzero(is_token_end)
        return last_tokens[token_ends], np.searchsorted(token_ends, offsets)

    def _fill_side_by_side(
        self,
        last_tokens: np.ndarray,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Store each prefix's last token, vectorized over words and deduplicating shared prefixes."""
        prefix_ids = np.zeros(len(starts), np.int64)
        states = match_lengths = np.zeros(1, np.int64)
        for depth in range(lengths.max(initial=0)):
            active = lengths > depth
            starts, lengths = starts[active], lengths[active]
            pos = starts + depth
            prefix_ids, keys = pd.factorize(
                prefix_ids[active] << _TOKEN_ID_BITS | symbols[pos]
            )
            prefix_pos = np.empty(len(keys), np.int64)
            prefix_pos[prefix_ids] = pos
            parent_ids = keys >> _TOKEN_ID_BITS
            states, match_lengths, tokens = self.automaton.read(
                states[parent_ids], match_lengths[parent_ids], symbols[prefix_pos]
            )
            pending = np.flatnonzero(self.length[tokens] <= depth)
            while len(pending):
                prev_tokens = last_tokens[
                    prefix_pos[pending] - self.length[tokens[pending]]
                ].astype(np.int64)
                pair_ids, pairs = pd.factorize(
                    prev_tokens << _TOKEN_ID_BITS | tokens[pending]
                )
                is_valid = self.compatible(
                    *np.divmod(pairs, 1 << _TOKEN_ID_BITS), np.array(_NO_MERGE_RANK)
                )
                pending = pending[~is_valid[pair_ids]]
                tokens[pending] = self.automaton.shorter_token[tokens[pending]]
            last_tokens[pos] = tokens[prefix_ids]

    @cached_property
    def _lookups(self) -> tuple[dict[int, int], dict[int, int]]:
        edges = dict(zip(self.automaton.keys.tolist(), self.automaton.targets.tolist()))
        return edges, {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _last_tokens(self, word: list[int]) -> list[int]:
        """Return each prefix's last token for one long word, where vectorizing would not pay off."""
        automaton, (edges, pair_ranks) = self.automaton, self._lookups

        @lru_cache(1 << 16)
        def is_compatible(first: int, second: int) -> bool:
            rank_limit = _NO_MERGE_RANK
            while (
                pair_ranks.get(first << _TOKEN_ID_BITS | second, _NO_MERGE_RANK)
                >= rank_limit
            ):
                if self.rank[first] > self.rank[second]:
                    rank_limit = self.rank[first]
                    first = self.right[first]
                elif self.rank[second] != NO_TOKEN:
                    rank_limit = self.rank[second] + 1
                    second = self.left[second]
                else:
                    return True
            return False

        last_tokens, state, match_length = [], 0, 0
        for pos, symbol in enumerate(word):
            while state << _TOKEN_ID_BITS | symbol not in edges:
                state = automaton.link.item(state)
                match_length = automaton.longest.item(state)
            state = edges[state << _TOKEN_ID_BITS | symbol]
            match_length = match_length + 1
            match_state = (
                state
                if match_length == automaton.longest[state]
                else automaton.link[state]
            )
            token = automaton.longest_token.item(match_state)
            while (prev_end := pos - self.length[token]) >= 0 and not is_compatible(
                last_tokens[prev_end], token
            ):
                token = automaton.shorter_token.item(token)
            last_tokens.append(token)
        return last_tokens
