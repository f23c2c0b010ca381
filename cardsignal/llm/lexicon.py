"""Fuzzy matching of words against a lexicon.

Each word has a Levenshtein automaton that accepts strings within a small edit distance. The automata
traverse the lexicon's trie, and a branch is pruned as soon as none of them has an active state.
States are encoded as one bitmask per edit count (Wu and Manber, 1992), so each step is vectorized
over all distinct words in a batch.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

# A term ending in this wildcard is a stem: it matches every longer word with that prefix.
STEM_WILDCARD = "*"

MAX_EDITS = 2
NO_MATCH = MAX_EDITS + 1

# Words of this length or longer can only match stems.
LETTERS_PER_STATE = 31
MAX_TERM_LENGTH = LETTERS_PER_STATE - NO_MATCH


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance: 0 for stems and short terms, to avoid false positives."""
    if term.endswith(STEM_WILDCARD) or len(term) < 5:
        return 0
    return 1 if len(term) < 9 else MAX_EDITS


@dataclass
class Trie:
    """A trie node for terms with a common prefix. ``budget`` is the most edits any of them allows."""

    branches: dict[str, "Trie"] = field(default_factory=dict)
    budget: int = 0
    term_edits: int | None = None
    is_stem: bool = False

    @classmethod
    def of(cls, terms: Iterable[str]) -> "Trie":
        root = cls()
        for term in terms:
            letters = term.removesuffix(STEM_WILDCARD)
            if not 0 < len(letters) <= MAX_TERM_LENGTH:
                raise ValueError(
                    f"a term must have 1 to {MAX_TERM_LENGTH} letters: {term!r}"
                )
            node = root
            for letter in letters:
                node = node.branches.setdefault(letter, cls())
                node.budget = max(node.budget, allowed_edits(term))
            if term.endswith(STEM_WILDCARD):
                node.is_stem = True
            else:
                node.term_edits = allowed_edits(term)
        return root


def lexicon_edit_distances(words: pa.Array, lexicon: Trie) -> np.ndarray:
    """Return each word's minimum distance to a term within that term's edit limit, or ``NO_MATCH``.

    An edit is an insertion, deletion, substitution or transposition of adjacent letters.
    """
    fixed_width = words.to_numpy(zero_copy_only=False).astype(f"U{LETTERS_PER_STATE}")
    code_points = np.zeros((len(words), LETTERS_PER_STATE + 1), np.uint32)
    code_points[:, 1:] = fixed_width.view(np.uint32).reshape(
        len(words), LETTERS_PER_STATE
    )
    # Bit j of a state is set if the trie prefix read so far matches the word's first j letters.
    accept_mask = np.uint32(1) << np.char.str_len(fixed_width).astype(np.uint32)
    letter_masks: dict[str, np.ndarray] = {}
    distances = np.full(len(words), NO_MATCH)

    initial_states = [
        np.full(len(words), (2 << n_edits) - 1, np.uint32)
        for n_edits in range(NO_MATCH)
    ]
    initial_swaps = [np.zeros(len(words), np.uint32)] * MAX_EDITS
    stack = [(lexicon, np.arange(len(words)), initial_states, initial_swaps)]
    while stack:
        node, active, states, swaps = stack.pop()
        if node.is_stem:
            distances[active[(states[0] & ~accept_mask[active]) != 0]] = 0
        if node.term_edits is not None:
            for n_edits, state in enumerate(states[: node.term_edits + 1]):
                accepted = active[(state & accept_mask[active]) != 0]
                distances[accepted] = np.minimum(distances[accepted], n_edits)
        for letter, child in node.branches.items():
            if letter not in letter_masks:
                bits = np.packbits(
                    code_points == ord(letter), axis=1, bitorder="little"
                )
                letter_masks[letter] = bits.view("<u4").ravel()
            new_states, new_swaps = _step(
                states[: child.budget + 1], swaps, letter_masks[letter][active]
            )
            if len(keep := np.flatnonzero(new_states[-1])):
                new_states, new_swaps = (
                    [mask[keep] for mask in masks] for masks in (new_states, new_swaps)
                )
                stack.append((child, active[keep], new_states, new_swaps))
    return distances


def _step(states: list, swaps: list, letter_mask: np.ndarray) -> tuple[list, list]:
    """Advance the automata by one letter and return the new states and pending transpositions.

    ``letter_mask`` marks the positions of that letter in each word.
    """
    new_states = [(states[0] << 1) & letter_mask]
    for state, fewer_edits, swap in zip(states[1:], states, swaps, strict=False):
        edited = (
            fewer_edits
            | (fewer_edits << 1)
            | (new_states[-1] << 1)
            | (swap & (letter_mask << 1))
        )
        new_states.append(((state << 1) & letter_mask) | edited)
    return new_states, [(state << 2) & letter_mask for state in states[:-1]]
