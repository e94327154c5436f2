"""Simple tree matching: the largest top-down, order-preserving alignment of two labelled trees."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from newsloom.llm.dom import Shape

# One entry per matched pair of children: their indices and the alignment of their own children.
Alignment = list[tuple[int, int, "Alignment"]]


def match(left: Shape, right: Shape) -> tuple[int, Alignment]:
    """Return the matched node count and the alignment. Nothing matches if the root labels differ.

    Supports wide trees by comparing only children with the same label and storing no full DP table.
    """
    if left[0] != right[0]:
        return 0, []
    # Matching a common prefix of identical children is always optimal.
    start, score, chain = 0, 1, None
    for left_child, right_child in zip(left[1], right[1]):
        if left_child != right_child:
            break
        n_matched, child_alignment = match(left_child, right_child)
        start, score, chain = (
            start + 1,
            score + n_matched,
            (chain, (start, start, child_alignment)),
        )

    indices_by_label = {}
    for j in reversed(range(start, len(right[1]))):
        indices_by_label.setdefault(right[1][j][0], []).append(j)
    # Best match chains so far, in increasing order of both end index in ``right`` and score.
    ends = [start - 1]
    scores = [score]
    chains = [chain]
    for i, left_child in enumerate(left[1][start:], start):
        for j in indices_by_label.get(left_child[0], ()):
            n_matched, child_alignment = match(left_child, right[1][j])
            k = bisect_left(ends, j)
            score = scores[k - 1] + n_matched
            chain = (chains[k - 1], (i, j, child_alignment))
            if k == len(ends) or ends[k] > j or scores[k] < score:
                dominated = slice(k, bisect_right(scores, score))
                ends[dominated], scores[dominated], chains[dominated] = (
                    [j],
                    [score],
                    [chain],
                )

    alignment, chain = [], chains[-1]
    while chain:
        chain, pair = chain
        alignment.append(pair)
    return scores[-1], alignment[::-1]


def merge(tree: Shape, other: Shape, alignment: Alignment | None = None) -> Shape:
    """Return ``tree`` with the unmatched subtrees of ``other`` inserted between matched ones."""
    children, tree_pos, other_pos = [], 0, 0
    for i, j, child_alignment in (
        match(tree, other)[1] if alignment is None else alignment
    ):
        children += [
            *tree[1][tree_pos:i],
            *other[1][other_pos:j],
            merge(tree[1][i], other[1][j], child_alignment),
        ]
        tree_pos, other_pos = i + 1, j + 1
    return tree[0], (*children, *tree[1][tree_pos:], *other[1][other_pos:])


def map_nodes_to_slots(page: Shape, tree: Shape) -> list[int]:
    """Map each ``page`` node, in pre-order, to the pre-order index (slot) of its match in ``tree``.

    An unmatched node inherits the slot of its nearest matched ancestor.
    """
    slots = []

    def assign_slots(
        node: Shape, tree_node: Shape, slot: int, alignment: Alignment
    ) -> None:
        slots.append(slot)
        child_slots = [slot + 1]
        for child in tree_node[1]:
            child_slots.append(child_slots[-1] + size(child))
        matches = {i: (j, child_alignment) for i, j, child_alignment in alignment}
        for i, child in enumerate(node[1]):
            if i in matches:
                j, child_alignment = matches[i]
                assign_slots(child, tree_node[1][j], child_slots[j], child_alignment)
            else:
                slots.extend([slot] * size(child))

    assign_slots(page, tree, 0, match(page, tree)[1])
    return slots


def size(tree: Shape) -> int:
    return 1 + sum(map(size, tree[1]))
