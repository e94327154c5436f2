"""Synthetic test documents and pure Python reference implementations of the exact operators."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import xxhash

from tests.support import make_arrow_table

DOCS_SCHEMA = "doc_id bigint, text string"
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

_SYLLABLES = "ka lo mi ne su ta ri é ßo the an".split()


def generate_text(seed, n_words):
    """Generate sentences and lines of words with one to four syllables, a few of them frequent."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ". ", ".\n"], [30, 3, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def write_corpus(folder, **tables):
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder, name, *columns):
    table = pq.read_table(f"{folder}/{name}.parquet").select(columns)
    return list(zip(*table.to_pydict().values()))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").encode().lower().decode()


def remove_duplicate_windows(docs, window_size):
    """Return each document's words, removing windows that also occur in one with a lower ID."""
    min_id_by_window = {}
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in docs]
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window_size + 1):
            min_id_by_window.setdefault(
                " ".join(words[start : start + window_size]), doc_id
            )
    deduplicated = []
    for doc_id, words in tokenized_docs:
        duplicate_positions = set()
        for start in range(len(words) - window_size + 1 if doc_id is not None else 0):
            if min_id_by_window[" ".join(words[start : start + window_size])] < doc_id:
                duplicate_positions.update(range(start, start + window_size))
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
    return deduplicated


def compute_simhash(text, shingle_size=4):
    words = split_words(lower(text))
    starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def group_by_hamming_distance(hashes, max_distance):
    edges = (
        (a, b)
        for a, b in combinations(set(hashes), 2)
        if (a ^ b).bit_count() <= max_distance
    )
    return find_connected_components(hashes, edges)


def find_benchmark_hits(texts, items, window_size):
    """Yield each text's word count, matched word positions and matching benchmark item IDs."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - window_size + 1) if words else 0):
            ngram_index.setdefault(words[start : start + window_size], set()).add(
                item_id
            )
    lengths = set(map(len, ngram_index))
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(words), sorted(matched_positions), sorted(
            str(matched_id) for matched_id in matched_ids - {None}
        )


def compute_mix_targets(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        scale = remaining_budget / sum(weights[source] for source in unallocated)
        capped = {
            s: max_epochs * sizes[s]
            for s in unallocated
            if scale * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped or {source: scale * weights[source] for source in unallocated}
        remaining_budget -= sum(capped.values())
    return targets


def sum_by_key(pairs):
    sums = Counter()
    for key, value in pairs:
        sums[key] += value
    return sums
