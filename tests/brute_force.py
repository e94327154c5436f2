"""Brute-force reference implementations for validating the distributed operators."""

from collections import Counter
from math import comb

import numpy as np


def pairwise_distances(left, right):
    return np.array([np.linalg.norm(right - row, axis=1) for row in left])


def groups(adjacency, nodes):
    """Return the connected components among ``nodes``, given a boolean adjacency matrix."""
    unvisited, components = set(nodes), []
    while unvisited:
        component, frontier = set(), {min(unvisited)}
        while frontier:
            component |= frontier
            frontier = (
                set(np.flatnonzero(adjacency[list(frontier)].any(axis=0)))
                & unvisited - component
            )
        unvisited -= component
        components.append(sorted(component))
    return components


def assign_topic_ids(clusters, n_points):
    topics = [-1] * n_points
    for topic, members in enumerate(sorted(clusters, key=lambda c: (-len(c), min(c)))):
        for member in members:
            topics[member] = topic
    return topics


def cluster_by_radius(vectors, radius, min_size=2):
    components = groups(
        pairwise_distances(vectors, vectors) <= radius, range(len(vectors))
    )
    return assign_topic_ids(
        [component for component in components if len(component) >= min_size],
        len(vectors),
    )


def cluster_by_hdbscan(vectors, min_size=2):
    """Run top-down HDBSCAN, removing a cluster's longest edges until it splits or is too small."""
    distances = pairwise_distances(vectors, vectors)
    core_dists = np.sort(distances, axis=1)[:, 2]
    return assign_topic_ids(
        select_stable_clusters(
            np.maximum(distances, np.maximum.outer(core_dists, core_dists)), min_size
        ),
        len(core_dists),
    )


def select_stable_clusters(weights, min_size=2):
    bottleneck = np.array(weights, float)
    for k in range(len(bottleneck)):
        bottleneck = np.minimum(
            bottleneck, np.maximum.outer(bottleneck[k], bottleneck[k])
        )
    np.fill_diagonal(bottleneck, 0)

    def select_in_subtree(members, birth_lambda):
        stability, children = 0.0, [members]
        while len(children) == 1:
            [cluster] = children
            level = bottleneck[np.ix_(cluster, cluster)].max()
            children = [
                component
                for component in groups(bottleneck < level, cluster)
                if len(component) >= min_size
            ]
            n_remaining = len(children[0]) if len(children) == 1 else 0
            stability += (len(cluster) - n_remaining) * (1 / level - birth_lambda)
        child_results = [select_in_subtree(child, 1 / level) for child in children]
        if birth_lambda > 0 and stability >= sum(total for total, _ in child_results):
            return stability, [members]
        return sum(total for total, _ in child_results), [
            c for _, selected in child_results for c in selected
        ]

    return select_in_subtree(list(range(len(bottleneck))), 0.0)[1]


def adjusted_rand_index(labels_a, labels_b):
    """Compute the adjusted Rand index, treating each noise point as a singleton cluster."""
    labels_a, labels_b = (
        [t if t >= 0 else -1 - i for i, t in enumerate(labels)]
        for labels in (labels_a, labels_b)
    )
    shared_pairs, pairs_a, pairs_b = (
        sum(comb(n, 2) for n in Counter(labels).values())
        for labels in (zip(labels_a, labels_b), labels_a, labels_b)
    )
    expected_pairs = pairs_a * pairs_b / comb(len(labels_a), 2)
    return (shared_pairs - expected_pairs) / ((pairs_a + pairs_b) / 2 - expected_pairs)


def tag_sentence(tokens, lexicon, rules):
    """Return the initial tags, final tags and line numbers of the rules that set them.

    Each rule is a (depth, conditions, conclusion) tuple.
    """
    tags = []
    while len(tags) < len(tokens):
        remaining = tokens[len(tags) :]
        length = max(
            n
            for n in range(1, len(remaining) + 1)
            if n == 1 or " ".join(remaining[:n]) in lexicon
        )
        tags += ["B"] + ["I"] * (length - 1)

    def get_feature(field, pos):
        return (
            {"word": tokens, "tag": tags}[field][pos] if 0 <= pos < len(tokens) else ""
        )

    final_tags, rule_lines = [], []
    for pos, tag in enumerate(tags):
        matched_depth, rule_line = 0, 1
        for line_no, (depth, conditions, conclusion) in enumerate(rules[1:], 2):
            if depth <= matched_depth:
                break
            matches = all(
                get_feature(field, pos + offset) == expected
                for (field, offset), expected in conditions.items()
            )
            if depth == matched_depth + 1 and matches:
                matched_depth = depth
                rule_line = line_no
                tag = conclusion
        final_tags.append(tag)
        rule_lines.append(rule_line)
    return tags, final_tags, rule_lines
