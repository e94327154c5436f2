import random

import pytest

from newsloom.llm import trie_join
from newsloom.llm.simhash import drop_near_duplicates
from newsloom.llm.trie_join import find_hamming_edges
from tests.llm.corpus import (
    find_connected_components,
    group_by_hamming_distance,
    compute_simhash,
)

WORD = 1 << 64


def flip_random_bits(value, n_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def find_linked_components(frame, fingerprints, max_distance):
    signed_rows = [(value - WORD * (value >> 63),) for value in fingerprints]
    edges = find_hamming_edges(
        frame("fingerprint bigint", signed_rows), max_distance
    ).collect()
    return find_connected_components(
        fingerprints, [(a % WORD, b % WORD) for a, b in edges]
    ), len(edges)


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_links_pairs_at_max_distance_but_not_beyond(frame, distance):
    rng = random.Random(distance)
    centres = [0, WORD - 1, *(rng.getrandbits(64) for _ in range(700))]
    fingerprints = {
        flip_random_bits(c, n, rng)
        for c in centres
        for n in (0, distance, distance + 1)
    }
    assert find_linked_components(frame, fingerprints, distance)[
        0
    ] == group_by_hamming_distance(fingerprints, distance)


@pytest.mark.parametrize("leaves_per_pair", [32_768, 400])
def test_dense_cluster_is_split_and_yields_few_edges(
    frame, leaves_per_pair, monkeypatch
):
    monkeypatch.setattr(trie_join, "LEAVES_PER_PAIR", leaves_per_pair)
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    fingerprints = {
        flip_random_bits(centre, rng.randint(1, 7), rng) for _ in range(2500)
    }
    groups, n_edges = find_linked_components(frame, fingerprints, 4)
    assert groups == group_by_hamming_distance(fingerprints, 4)
    assert n_edges < 30 * len(fingerprints)
