"""Vectorized word-boundary tagging for one Arrow batch of sentences.

Tokens are encoded as integer symbols in one flat array, with two ``EDGE`` symbols as padding
between sentences. A context lookup is then an index offset that cannot reach another sentence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

EDGE, BEGIN, INSIDE = range(3)
CONTEXT_RADIUS = 2


class Tokens:
    """The tokens of an array of texts, each given as a list of space-separated sentences."""

    def __init__(self, texts: pa.ListArray):
        sentences = pc.utf8_split_whitespace(texts.flatten())
        self.forms = sentences.flatten()
        self.sentence_starts = _list_offsets(sentences)
        self.first_sentences = _list_offsets(texts)
        self.text_starts = self.sentence_starts[self.first_sentences]
        self.sentence = np.repeat(
            np.arange(len(sentences)), np.diff(self.sentence_starts)
        )
        self.places = np.arange(len(self.forms)) + CONTEXT_RADIUS * (self.sentence + 1)
        self._width = len(self.forms) + CONTEXT_RADIUS * (len(sentences) + 1)

    def lay_out(self, values: np.ndarray | int) -> np.ndarray:
        padded = np.full(self._width, EDGE)
        padded[self.places] = values
        return padded


class Trie:
    """A prefix tree that maps symbol sequences to values and matches many rows at once."""

    def __init__(self, values: dict[tuple[int, ...], int], radix: int):
        self.radix = radix
        self.levels = []
        nodes = {(): 0}
        for depth in range(1, max(map(len, values), default=0) + 1):
            prefixes = sorted({key[:depth] for key in values if len(key) >= depth})
            keys = np.array(
                [nodes[prefix[:-1]] * radix + prefix[-1] for prefix in prefixes]
            )
            self.levels.append(
                (keys, np.array([values.get(prefix, -1) for prefix in prefixes]))
            )
            nodes = {prefix: node for node, prefix in enumerate(prefixes)}

    def matches(
        self, columns: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and values of prefix matches in ``columns``, shortest first."""
        rows = nodes = None
        for (keys, values), column in zip(self.levels, columns):
            # A small lookup table of valid next symbols rules out most rows without hashing.
            is_valid_next = np.zeros(self.radix, bool)
            is_valid_next[keys % self.radix] = True
            if rows is None:
                rows = np.flatnonzero(is_valid_next.take(column))
                nodes = (is_valid_next.cumsum() - 1).take(column.take(rows))
            else:
                candidates = np.flatnonzero(is_valid_next.take(column.take(rows)))
                rows = rows.take(candidates)
                nodes = _index_in(
                    nodes.take(candidates) * self.radix + column.take(rows), keys, -1
                )
                rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            if (values >= 0).any():
                matched = np.flatnonzero(values.take(nodes) >= 0)
                yield rows.take(matched), values.take(nodes.take(matched))


class Tagger:
    """A tagger backed by an indexed dictionary and rule tree. ``rules`` must be in line order."""

    def __init__(self, words: Iterable[str], rules: Sequence[dict]):
        symbols = defaultdict(lambda: len(symbols), {"": EDGE, "B": BEGIN, "I": INSIDE})
        encoded = (
            tuple(symbols[syllable] for syllable in word.split(" ")) for word in words
        )
        lengths = {
            word: len(word) for word in encoded if len(word) > 1 and EDGE not in word
        }

        # Rules at the same depth that test the same fields share a trie keyed by the tested values.
        index_by_line = {rule["line_no"]: index for index, rule in enumerate(rules)}
        templates = defaultdict(dict)
        for index, rule in enumerate(rules[1:], 1):
            tests = sorted(
                rule["tests"], key=lambda t: (t["field"] == "tag", t["token_offset"])
            )
            template = tuple((test["field"], test["token_offset"]) for test in tests)
            key = (
                *(symbols[test["literal"]] for test in tests),
                index_by_line[rule["parent_line_no"]],
            )
            templates[rule["depth"], template].setdefault(key, index)

        self.line_nos = np.array([rule["line_no"] for rule in rules] or [0])
        self.conclusions = np.array(
            [symbols[rule["conclusion"]] for rule in rules] or [BEGIN]
        )
        self.vocabulary = pa.array(list(symbols), pa.string())
        radix = max(len(symbols), len(rules)) + 1
        self.dictionary = Trie(lengths, radix)
        self.rule_levels = [
            [] for _ in range(max((depth for depth, _ in templates), default=0))
        ]
        for (depth, template), values in templates.items():
            self.rule_levels[depth - 1].append(
                ((*template, ("rule", 0)), Trie(values, radix))
            )

    def symbols(self, tokens: Tokens) -> np.ndarray:
        return tokens.lay_out(
            _index_in(tokens.forms, self.vocabulary, len(self.vocabulary))
        )

    def initial_tags(self, tokens: Tokens, symbols: np.ndarray) -> np.ndarray:
        """Tag each token by greedy left-to-right longest matching against the dictionary."""
        longest = np.zeros(len(symbols), int)
        shifted = [symbols[offset:] for offset in range(len(self.dictionary.levels))]
        for positions, lengths in self.dictionary.matches(shifted):
            longest[positions] = lengths
        starts = np.flatnonzero(longest)
        ends = starts + longest[starts]

        # Select matches that no earlier one overlaps, then the first match after each selected one.
        selected = np.append(starts, len(symbols)) >= np.maximum.accumulate(
            np.append(0, ends)
        )
        next_match = np.searchsorted(starts, ends)
        frontier = next_match[selected[:-1]]
        while len(frontier := frontier[~selected[frontier]]):
            selected[frontier] = True
            frontier = next_match[frontier]

        deltas = np.zeros(len(symbols), int)
        deltas[starts[selected[:-1]] + 1] = 1
        deltas[ends[selected[:-1]]] = -1
        return np.where(deltas.cumsum()[tokens.places], INSIDE, BEGIN)

    def tag(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's initial tag, final tag and the line number of the deciding rule."""
        symbols = self.symbols(tokens)
        initial = self.initial_tags(tokens, symbols)
        fields = {
            "word": symbols,
            "tag": tokens.lay_out(initial),
            "rule": tokens.lay_out(0),
        }
        active = tokens.places
        for level in self.rule_levels:
            features = {feature for template, _ in level for feature in template}
            columns = {
                (field, offset): fields[field].take(active + offset)
                for field, offset in features
            }
            child = np.full(len(active), len(self.line_nos))
            for template, trie in level:
                for rows, rules in trie.matches(
                    [columns[feature] for feature in template]
                ):
                    child[rows] = np.minimum(child[rows], rules)
            has_match = child < len(self.line_nos)
            active = active[has_match]
            fields["rule"][active] = child[has_match]
        rule = fields["rule"][tokens.places]
        return (
            initial,
            np.where(rule > 0, self.conclusions[rule], initial),
            self.line_nos[rule],
        )


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def _index_in(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array, default: int
):
    return (
        pc.index_in(values, pa.array(value_set))
        .fill_null(default)
        .to_numpy()
        .astype(int)
    )
