"""Compare spelling groups with a brute-force pairwise search on synthetic misspellings."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from regulars.llm import edit_filters
from regulars.llm.edit_filters import find_single_edit_pairs, probe_edits
from regulars.llm.spelling import VariantRule, group_spellings, extract_words
from regulars.sources.tables import create_small_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    prefix_len = len(commonprefix([a, b]))
    return a[prefix_len + (len(a) >= len(b)) :] == b[prefix_len + (len(b) >= len(a)) :]


def brute_force_spelling_groups(counts, rule):
    vocab = {w: n for w, n in counts.items() if len(w or "") >= rule.min_length}
    vocab = {word: n for word, n in vocab.items() if n >= rule.min_count}
    neighbours = {
        word: [other for other in vocab if one_edit_apart(word, other)]
        for word in vocab
    }
    best = {
        word: min(neighbours[word], key=lambda w: (-vocab[w], w))
        for word in vocab
        if neighbours[word]
    }
    forms = {
        word: form
        for word, form in best.items()
        if vocab[form] >= rule.ratio * vocab[word]
    }
    for word in sorted(vocab):
        root, form = word, forms.get(word)
        while root in forms:
            root = forms[root]
        yield word, form, root, vocab[word], len(neighbours[word]), vocab.get(form)


def assert_matches_brute_force(spark, counts, rule):
    counts_df = create_small_table(
        spark, counts.items(), "word string, n int"
    ).repartition(3)
    occurrences = counts_df.selectExpr(
        "*", "explode(sequence(1, n)) AS form", "n AS other"
    )
    assert sorted(group_spellings(occurrences, rule).collect()) == list(
        brute_force_spelling_groups(counts, rule)
    )


@pytest.fixture(scope="module")
def counts():
    """Word counts with many single-edit neighbours, ties, repeated letters and a nine-edit chain."""
    rng = random.Random(1)
    words = (
        "".join(rng.choices("aabé\x00😀￿", k=rng.randint(1, 7))) for _ in range(900)
    )
    chain = {"z" * (5 + step): 3 * 2**step for step in range(10)}
    return (
        {word: rng.choice([1, 3, 3, 5, 6, 12]) for word in words}
        | chain
        | {None: 9, "": 9}
    )


@pytest.mark.parametrize(
    "rule, broadcast_blocks",
    [
        (VariantRule(), 10**6),
        (VariantRule(min_length=1, min_count=1, ratio=1.5), 70),
        (VariantRule(min_length=2, filter_bits=0.001), 10**6),
    ],
    ids=["plain", "filters sent in parts", "saturated filters"],
)
def test_groups_match_brute_force(
    spark, counts, as_if_large, monkeypatch, rule, broadcast_blocks
):
    monkeypatch.setattr(edit_filters, "MAX_BROADCAST_BLOCKS", broadcast_blocks)
    assert_matches_brute_force(spark, counts, rule)


def test_finds_variants_of_multi_megabyte_words(spark):
    word = "".join(random.Random(2).choices("abcdé", k=2_000_000))
    variants = {
        word: 6,
        word[:-9] + word[-8:]: 3,
        f"{word[:77]}x{word[78:]}": 3,
        word[::-1]: 3,
    }
    assert_matches_brute_force(spark, variants, VariantRule())


def test_filter_false_positives_are_rare_and_removed_by_join(spark):
    rng = random.Random(3)
    words = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(5000)
    }
    typos = {word[:4] + word[5:] for word in sorted(words)[::10]}
    vocabulary = create_small_table(
        spark, [(word, 1) for word in words | typos], "word string, n long"
    )
    assert {row.other for row in find_single_edit_pairs(vocabulary).collect()} == typos
    assert len(typos) < probe_edits(vocabulary).count() < len(typos) + 0.1 * len(words)


def test_extracts_maximal_runs_and_lowercases_only_ascii(spark):
    docs = documents(
        spark, [(1, "ÉCOLE l'École×2 naïve_Œuvre"), (None, "Ab"), (2, None), (3, "")]
    )
    word_counts = Counter(map(tuple, extract_words(docs).collect()))
    expected = [(1, word) for word in "École l École× naïve uvre".split()] + [
        (None, "ab")
    ]
    assert (
        word_counts == Counter(expected)
        and extract_words(docs, min_length=5).count() == 3
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS * 3, []], ids=["odd rows", "no rows"])
def test_grouping_handles_edge_cases_and_empty_input(spark, rows):
    words_df = extract_words(documents(spark, rows))
    expected = brute_force_spelling_groups(
        Counter(row.word for row in words_df.collect()), VariantRule()
    )
    assert sorted(group_spellings(words_df).collect()) == list(expected)
