"""Test the benchmark-matching automaton against a brute-force sliding-window search."""

import pickle
import random
import re
from collections import Counter, defaultdict

import pytest

from tallywave.llm.decontamination import BenchmarkMatcher
from tallywave.runtime import shipped, create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_words,
)

WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def reference_contamination_scan(text, items, window):
    def tokenize(raw_text):
        return tuple(
            word.encode().lower() for word in WORD_PATTERN.findall(raw_text or "")
        )

    patterns, words, hit_positions, matched_ids = (
        defaultdict(set),
        tokenize(text),
        set(),
        set(),
    )
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for start in range(max(len(item_words) - window + 1, bool(item_words))):
            patterns[item_words[start : start + window]].add(item_id)
    for length in set(map(len, patterns)):
        for start in range(len(words) - length + 1):
            if words[start : start + length] in patterns:
                hit_positions.update(range(start, start + length))
                matched_ids |= patterns[words[start : start + length]]
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(str(item_id) for item_id in matched_ids - {None})),
    )


def make_matcher(spark, items, **options):
    return BenchmarkMatcher(
        create_small_dataframe(spark, items, "item_id long, text string"), **options
    )


@pytest.mark.parametrize("window", [1, 4, 10])
def test_hits_and_item_ids_match_brute_force_search(spark, window):
    rng = random.Random(window)

    def generate_text(n_words):
        return "".join(
            rng.choice("aAé7") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [(i, generate_text(rng.randrange(3, 16))) for i in range(25)]
    items += [
        items[0],
        (0, generate_text(12)),
        (None, "one id"),
        (30, None),
        (31, "?!"),
        (32, "Comes twice"),
        (33, "twice"),
    ]
    rows = [
        (i, generate_text(rng.randrange(200)) + rng.choice(items[:25])[1][: i % 90])
        for i in range(150)
    ]
    rows += EDGE_CASE_ROWS
    actual = (
        make_matcher(spark, items, window=window).scan(documents(spark, rows)).collect()
    )
    expected = Counter(
        (doc_id, *reference_contamination_scan(text, items, window))
        for doc_id, text in rows
    )
    assert Counter((*row[:3], tuple(row.item_ids)) for row in actual) == expected
    for row in (row for row in actual if row.doc_id in range(150)):
        assert (
            sum(
                len(WORD_PATTERN.findall(rows[row.doc_id][1][start:end]))
                for start, end in row.spans
            )
            == row.n_hit
        )


def test_spans_use_original_code_point_offsets_and_cover_all_text_columns(spark):
    benchmark_df = create_small_dataframe(
        spark,
        [(1, "Où est le café?", "à gauche")],
        "item_id long, question string, answer string",
    )
    text = "😀😀 -- Où  EST, le\ncafé! Réponse: à Gauche."
    matcher = BenchmarkMatcher(
        benchmark_df, window=3, text_columns=["question", "answer"]
    )
    _, row = (
        matcher.scan(documents(spark, [(0, "éé"), (1, text)]).coalesce(1))
        .orderBy("doc_id")
        .collect()
    )
    assert [text[start:end] for start, end in row.spans] == [
        "Où  EST, le\ncafé",
        "à Gauche",
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = documents(spark, [(i, "b a") for i in range(9)] + [(9, "a b")])
    clean_df = make_matcher(spark, [(1, "a b")]).uncontaminated(docs_df)
    assert clean_df.columns == docs_df.columns and collect_row_counts(
        clean_df
    ) == collect_row_counts(docs_df.filter("doc_id < 9"))


def test_sharded_benchmark_matches_single_automaton(spark):
    rng = random.Random(0)
    words = [f"é{word}" for word in generate_words(rng, 60)]
    items = [(i % 11, " ".join(words[3 * i : 3 * i + 2 + i % 5])) for i in range(18)]
    items += [(None, "one id"), (30, None), (31, "comes twice"), (32, "row comes")]
    rows = [
        (i, ", ".join(words[i : i + rng.randrange(30)] * (1 + i % 2)))
        for i in range(60)
    ] + EDGE_CASE_ROWS
    docs_df = documents(spark, rows)
    unsharded = make_matcher(spark, items, window=4)
    sharded = make_matcher(spark, items, window=4, max_bytes=4000)

    def collect_matches(matcher):
        return Counter(
            (*row[:3], tuple(row.item_ids), tuple(row.spans))
            for row in matcher.scan(docs_df).collect()
        )

    actual = collect_matches(sharded)
    expected = Counter(
        (doc_id, *reference_contamination_scan(text, items, 4)) for doc_id, text in rows
    )
    assert Counter(
        row[:4] for row in actual.elements()
    ) == expected and actual == collect_matches(unsharded)
    assert collect_row_counts(sharded.uncontaminated(docs_df)) == collect_row_counts(
        unsharded.uncontaminated(docs_df)
    )
    assert sharded.scan(documents(spark, [])).collect() == []


def test_automata_respect_max_bytes_with_short_words_and_long_windows(
    spark, monkeypatch
):
    def record_size_and_ship(session, scanner):
        sizes.append(len(pickle.dumps(scanner)))
        return shipped(session, scanner)

    rng, sizes = random.Random(0), []
    monkeypatch.setattr("tallywave.llm.decontamination.shipped", record_size_and_ship)
    items = [(i, " ".join(rng.choices("0123456789aZé😀", k=400))) for i in range(12)]
    matches_df = make_matcher(spark, items, window=30, max_bytes=1_500_000).scan(
        documents(spark, items)
    )
    assert set(collect_row_counts(matches_df, "n_hit")) == {(400,)} and max(
        sizes
    ) <= 1_500_000 < sum(sizes)


def test_empty_inputs_have_no_matches_and_oversized_item_raises(spark):
    assert set(
        collect_row_counts(
            make_matcher(spark, []).scan(documents(spark, EDGE_CASE_ROWS)), "n_hit"
        )
    ) == {(0,)}
    assert make_matcher(spark, [(1, "a")]).scan(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="one automaton"):
        make_matcher(spark, [(1, "a b c")], max_bytes=3)
