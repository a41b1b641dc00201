"""A deterministic finite automaton (DFA) that accepts exactly the token sequences that BPE produces.

Construction starts from a single state with a self-loop for every byte. Each merge rule ``left + right`` is then
applied in priority order (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024):

* every path ``left, right`` gets a parallel transition labelled with the merged token;
* transitions on ``left`` are redirected to a copy of their old target that has no transition on ``right``.

Every word matches exactly one path from the start state, and the labels on that path are the word's tokens.

Dense tables would have billions of entries. Since a state differs little from the one it was copied from, rows are
stored as shared copy-on-write pages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from spotledger.llm.batches import sizes_to_offsets

TRANSITION_PAGE_SIZE = 1024
BYTE_PAGE_SIZE = 16
LONG_WORD_BYTES = 256


class TransitionTable(NamedTuple):
    """DFA transition table. All transitions on a token share one ``target``, so each state is a bitset of tokens."""

    target: np.ndarray
    column: np.ndarray
    rows: np.ndarray
    pages: np.ndarray

    def leave(self, state, token):
        """Return 1 where ``state`` has a transition on ``token``, otherwise 0."""
        column = self.column[token]
        return (
            self.pages[
                self.rows[state, column // TRANSITION_PAGE_SIZE],
                (column & TRANSITION_PAGE_SIZE - 1) >> 3,
            ]
            >> (column & 7)
            & 1
        )


class LabelMatcher(NamedTuple):
    """Byte-level automaton that finds the transition labels ending at the current byte, longest first."""

    rows: np.ndarray
    pages: np.ndarray
    longest: np.ndarray
    shorter: np.ndarray
    length: np.ndarray

    def read(self, node, byte):
        """Return the node reached from ``node`` after consuming ``byte``."""
        return self.pages[
            self.rows[node, byte // BYTE_PAGE_SIZE], byte & BYTE_PAGE_SIZE - 1
        ]


def compile_transition_table(
    vocab_size: int, alphabet: Sequence[int], merges: Sequence[tuple[int, int, int]]
) -> tuple[TransitionTable, set[int]]:
    """Apply each ``(left, right, merged)`` rule in order and return the table and the tokens that label a transition.

    Each token reserves a range of columns: its own, plus those of the tokens that later merges build by extending it to
    the right. Reassigning part of that range to the merged token adds the new transition to every state that has a
    transition on ``left`` in a single step.
    """
    width = [1] * vocab_size
    for left, _, merged in reversed(merges):
        width[left] += width[merged]
    # The entry after the last token is a start-of-word sentinel that points to the start state.
    column = [0] * vocab_size
    target = [0] * (vocab_size + 1)
    num_columns = 0
    for token in alphabet:
        column[token], num_columns = num_columns, num_columns + width[token]

    rows = np.zeros(
        (len(merges) + 1, -(-num_columns // TRANSITION_PAGE_SIZE)), np.int32
    )
    pages = [(1 << TRANSITION_PAGE_SIZE) - 1]
    labels = set(alphabet)
    for new_state, (left, right, merged) in enumerate(merges, 1):
        start = column[right]
        stop = column[right] + width[right]
        rows[new_state] = rows[target[left]]
        if {left, right} <= labels and pages[
            rows[new_state, start // TRANSITION_PAGE_SIZE]
        ] >> start % TRANSITION_PAGE_SIZE & 1:
            labels.add(merged)
            for page_idx in range(
                start // TRANSITION_PAGE_SIZE, -(-stop // TRANSITION_PAGE_SIZE)
            ):
                low = max(start - page_idx * TRANSITION_PAGE_SIZE, 0)
                high = min(stop - page_idx * TRANSITION_PAGE_SIZE, TRANSITION_PAGE_SIZE)
                pages.append(
                    pages[rows[new_state, page_idx]] & ~((1 << high) - (1 << low))
                )
                rows[new_state, page_idx] = len(pages) - 1
            target[merged], target[left] = target[right], new_state
        width[left] -= width[merged]
        column[merged] = column[left] + width[left]
    bits = np.frombuffer(
        b"".join(page.to_bytes(TRANSITION_PAGE_SIZE // 8, "little") for page in pages),
        np.uint8,
    )
    return (
        TransitionTable(
            np.array(target), np.array(column), rows, bits.reshape(len(pages), -1)
        ),
        labels,
    )


def compile_label_matcher(vocab_size: int, tokens: Mapping[bytes, int]) -> LabelMatcher:
    """Build an Aho-Corasick automaton over the tokens' bytes, with all failure transitions precomputed."""
    prefixes = sorted(
        {token[:stop] for token in tokens for stop in range(len(token) + 1)},
        key=lambda p: (len(p), p),
    )
    rows = np.zeros((len(prefixes), 256 // BYTE_PAGE_SIZE), np.int32)
    pages = np.zeros((len(prefixes), BYTE_PAGE_SIZE), np.int32)
    failure_links = [0] * len(prefixes)
    longest = [-1] * len(prefixes)
    shorter = [-1] * vocab_size
    length = [0] * vocab_size
    # Nodes are in breadth-first order, so each node's children directly follow those of the previous node.
    child = 1
    for node, prefix in enumerate(prefixes):
        rows[node], longest[node] = (
            rows[failure_links[node]],
            longest[failure_links[node]],
        )
        if (token := tokens.get(prefix)) is not None:
            shorter[token], longest[node], length[token] = (
                longest[node],
                token,
                len(prefix),
            )
        while child < len(prefixes) and prefixes[child][:-1] == prefix:
            page_idx, page_offset = divmod(prefixes[child][-1], BYTE_PAGE_SIZE)
            pages[child] = pages[rows[node, page_idx]]
            failure_links[child] = int(pages[child, page_offset])
            pages[child, page_offset] = rows[node, page_idx] = child
            child += 1
    return LabelMatcher(
        rows, pages, np.array(longest), np.array(shorter), np.array(length)
    )


def encode_words(
    transitions: TransitionTable,
    matcher: LabelMatcher,
    data: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise each word and return the concatenated token ids along with each word's offsets into them.

    Every prefix of a word has a unique DFA path. ``last_token`` stores the final token of that path: among the tokens
    ending at this byte, the one with a transition from the state reached where that token starts. It is -1 before a
    word's first byte.
    """
    sizes = np.diff(offsets)
    slot_offsets = offsets + np.arange(len(offsets))
    last_token = np.full(slot_offsets[-1], -1, np.int32)
    on_path = np.zeros(slot_offsets[-1], bool)
    for word_idx in np.flatnonzero(sizes > LONG_WORD_BYTES):
        slots = slice(slot_offsets[word_idx], slot_offsets[word_idx + 1])
        _encode_long_word(
            transitions,
            matcher,
            data[offsets[word_idx] : offsets[word_idx + 1]],
            last_token[slots].data,
            on_path[slots].data,
        )

    short_words = np.flatnonzero(sizes <= LONG_WORD_BYTES)
    short_words = short_words[
        np.argsort(sizes[short_words].astype(np.uint16), kind="stable")
    ]
    sizes = sizes[short_words]
    starts = offsets[short_words]
    slots = slot_offsets[short_words]
    nodes = np.zeros(len(short_words), np.int32)
    for step in range(sizes.max(initial=0)):
        active = slice(np.searchsorted(sizes, step, "right"), None)
        nodes[active] = matcher.read(nodes[active], data[starts[active] + step])
        slot = slots[active] + step + 1
        token = matcher.longest[nodes[active]]
        while len(slot):
            last_token[slot] = token
            rejected = np.flatnonzero(
                transitions.leave(
                    transitions.target[last_token[slot - matcher.length[token]]], token
                )
                == 0
            )
            slot = slot[rejected]
            token = matcher.shorter[token[rejected]]

    slot = slots + sizes
    while len(slot := slot[last_token[slot] >= 0]):
        on_path[slot] = True
        slot = slot - matcher.length[last_token[slot]]
    return last_token[on_path], sizes_to_offsets(on_path)[slot_offsets]


def _encode_long_word(
    transitions: TransitionTable,
    matcher: LabelMatcher,
    word: np.ndarray,
    last_token: memoryview,
    on_path: memoryview,
) -> None:
    """Encode one long word with a scalar loop, since vectorised operations would run on single-element arrays."""
    transitions = TransitionTable(*map(memoryview, transitions))
    matcher = LabelMatcher(*map(memoryview, matcher))
    node = 0
    for slot, byte in enumerate(word.data, 1):
        node = matcher.read(node, byte)
        token = matcher.longest[node]
        while not transitions.leave(
            transitions.target[last_token[slot - matcher.length[token]]], token
        ):
            token = matcher.shorter[token]
        last_token[slot] = token
    slot = len(word)
    while slot:
        on_path[slot] = True
        slot -= matcher.length[last_token[slot]]
