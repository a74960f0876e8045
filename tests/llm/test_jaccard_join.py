"""Test the token-group Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallywave.llm.components import connected_components
from tallywave.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tallywave.llm.token_groups import TokenGroup, link_matrix
from tallywave.llm.workspace import workspace
from tallywave.runtime import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_words,
    split_words,
)


def reference_jaccard_join(rows, n_words, threshold):
    shingles = []
    for _, text in rows:
        words = split_words(text)
        shingles.append(
            {
                tuple(words[i : i + n_words])
                for i in range(max(len(words) - n_words + 1, bool(words)))
            }
        )
    components = [{i} for i in range(len(rows))]
    n_links = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            n_links.update((a, b))
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    ids = [
        [rows[member][0] for member in members if rows[member][0] is not None]
        for members in components
    ]
    return [
        (row[0], len(shingles[i]), min(ids[i], default=None), n_links[i])
        for i, row in enumerate(rows)
    ]


def generate_near_duplicates(seed):
    """Generate a corpus with near duplicates, exact duplicates and a passage shared by many documents.

    Random edits form chain- and star-shaped clusters with similarities above and below the threshold.
    """
    rng, texts = random.Random(seed), []
    shared_passage = generate_words(rng, 60)
    for n_variants in (60, 25, 10, 4, 2, 2):
        cluster = [generate_words(rng, rng.randrange(40, 120))]
        for _ in range(n_variants):
            words = list(rng.choice(cluster))
            for _ in range(rng.randrange(3)):
                start = rng.randrange(len(words))
                words[start : start + rng.randrange(3)] = generate_words(
                    rng, rng.randrange(3)
                )
            cluster.append(words)
        texts += cluster
    texts += [
        shared_passage + generate_words(rng, rng.randrange(25)) for _ in range(40)
    ]
    texts += [generate_words(rng, rng.randrange(1, 40), 2) for _ in range(60)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("n_words", "similarity", "count_links", "group_size"),
    [(4, 0.85, False, 3), (5, 0.8, True, 7), (2, 0.9, False, 1), (1, 1.0, True, 256)],
)
def test_components_and_link_counts_match_brute_force(
    spark, n_words, similarity, count_links, group_size
):
    rows = [
        *generate_near_duplicates(n_words),
        *EDGE_CASE_ROWS,
        (8000, f"{LONG_TEXT} more"),
        (None, "One"),
    ]
    components_df = jaccard_join(
        documents(spark, rows),
        n_words,
        similarity,
        count_links,
        group_size,
        block_bytes=20_000,
    )
    assert collect_row_counts(components_df) == Counter(
        row[: 3 + count_links]
        for row in reference_jaccard_join(rows, n_words, similarity)
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(60)]
    rows = list(
        enumerate(map(" ".join, [words[:20], words[:17], words[30:51], words[30:47]]))
    )
    components_df = jaccard_join(documents(spark, rows), n_words=1, similarity=0.85)
    assert dict(collect_row_counts(components_df, "doc_id", "component_id").keys()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_group_is_pruned_without_decoding_when_union_overlap_is_too_small():
    query_group = TokenGroup(
        0,
        np.array([4]),
        np.array([1]),
        np.arange(4, dtype="<u8").tobytes(),
        bytes([0b11110000]),
    )
    undecodable_group = TokenGroup(
        1, np.array([4]), np.array([1]), np.arange(1, 5, dtype="<u8").tobytes(), None
    )
    assert link_matrix(query_group, undecodable_group, Fraction(4, 5)) is None


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_columns(spark):
    text = " ".join(generate_words(random.Random(0), 200))
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (7, text),
            (3, f"{text} more"),
            (None, text),
            (3, f"{text} more"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        {*EDGE_CASE_ROWS, (3, f"{text} more")} - {(9004, "one")}
    )


def test_empty_input_produces_no_components(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_shuffled_path_graph_forms_one_component(spark):
    nodes = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (51, 50),
        (60, 60),
    ]
    with workspace(spark) as ws:
        components_df = connected_components(
            create_small_dataframe(spark, edges, "node long, root long"), ws
        )
        assert collect_row_counts(components_df) == Counter(
            [*((node, 0) for node in range(1, 40)), (51, 50)]
        )
