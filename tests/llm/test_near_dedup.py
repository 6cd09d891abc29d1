"""Tests for MinHash signatures, exact pair verification and near-duplicate clustering against brute force."""

import random
from dataclasses import replace

import numpy as np
import pytest

from duewatch.llm.minhash import bag_minhash, set_minhash
from duewatch.llm.near_dedup import (
    DOCUMENT_SIMILARITY,
    drop_near_duplicates,
    duplicate_classes,
)
from duewatch.llm.substring_dedup import PARAGRAPH_SIMILARITY
from duewatch.llm.words import TokenizedTexts
from tests.helpers import to_multiset
from tests.llm.corpora import (
    brute_force_clusters,
    collect_and_check_passthrough,
    make_documents_df,
    replace_words,
    jaccard,
    random_text,
    count_shingles,
    table,
)

REPEATED_PHRASE = "la la li lo lu "


def compute_signatures(minhash, texts, num_hashes):
    return minhash(
        TokenizedTexts([text.encode() for text in texts]).shingles(
            5, at_least_one=True
        ),
        num_hashes,
    )


def make_adversarial_corpus(seed):
    """Return shuffled texts that are hard to cluster.

    Includes edits near the similarity threshold, a chain of overlapping texts, truncated
    copies, texts that share a template, and texts that differ only in shingle counts.
    """
    rng = random.Random(seed)
    base = random_text(seed, 100)
    chain_words = random_text(seed + 1, 200).split()
    edited = [
        replace_words(base, *rng.sample(range(100), rng.randrange(1, 5)))
        for _ in range(70)
    ]
    truncated = [" ".join(base.split()[:length]) for length in (90, 80, 66, 40)]
    overlapping = [
        " ".join(chain_words[start : start + 80]) for start in range(0, 120, 7)
    ]
    templated = [
        f"{random_text(seed + 2, 70)} {random_text(seed + 10 + n, 12)}"
        for n in range(25)
    ]
    repetitive = [REPEATED_PHRASE * count for count in (2, 9, 10, 30, 33, 70)]
    texts = [
        *edited,
        *truncated,
        *overlapping,
        *templated,
        *repetitive,
        *edited[:5],
        "",
        "a b",
        "A  b",
        "a b c",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "minhash, weighted", [(bag_minhash, True), (set_minhash, False)]
)
@pytest.mark.parametrize(
    "one, other",
    [
        (random_text(1), replace_words(random_text(1), 30)),
        (REPEATED_PHRASE * 3, REPEATED_PHRASE * 11),
        (REPEATED_PHRASE * 700 + random_text(2), REPEATED_PHRASE * 450),
        ("a " * 9, "a " * 11),
        (random_text(3), random_text(4)),
    ],
    ids=["edited", "repeated", "heavy", "one_shingle", "unrelated"],
)
def test_minhash_estimates_jaccard_similarity(minhash, weighted, one, other):
    signature_a, signature_b = compute_signatures(minhash, [one, other], 10_000)
    similarity = jaccard(count_shingles(one, weighted), count_shingles(other, weighted))
    assert np.mean(signature_a == signature_b) == pytest.approx(similarity, abs=0.02)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "a", REPEATED_PHRASE * 40, random_text(1, 50_000)]
    unbatched_signatures = [
        compute_signatures(bag_minhash, [text], 192)[0] for text in texts
    ]
    assert (compute_signatures(bag_minhash, texts, 192) == unbatched_signatures).all()


@pytest.mark.parametrize("resemblance", [DOCUMENT_SIMILARITY, PARAGRAPH_SIMILARITY])
def test_lsh_bands_have_high_recall_at_threshold(resemblance):
    originals = [random_text(seed, 49) for seed in range(500)]
    near_duplicates = [replace_words(text, 20) for text in originals]
    assert (
        jaccard(count_shingles(originals[0]), count_shingles(near_duplicates[0])) == 0.8
    )
    original_bands, duplicate_bands = (
        np.array(resemblance.sign([text.encode() for text in texts]).to_pylist())
        for texts in (originals, near_duplicates)
    )
    assert (original_bands == duplicate_bands).any(
        axis=1
    ).mean() >= 0.998 and resemblance.recall(0.8) > 0.9997


@pytest.mark.parametrize("weighted", [True, False])
@pytest.mark.parametrize("seed", range(4))
def test_spanning_links_yield_same_clusters_as_brute_force(seed, weighted):
    threshold_pair = [random_text(99, 49), replace_words(random_text(99, 49), 20)]
    texts = make_adversarial_corpus(seed) + threshold_pair
    similarity_config = replace(DOCUMENT_SIMILARITY, weighted=weighted)
    cluster_ids = np.arange(len(texts))
    encoded = [text.encode() for text in texts]
    tile_ids = np.zeros(len(texts), int)
    for edge in similarity_config.spanning_links(
        encoded, tile_ids, np.arange(len(texts))
    ):
        low, high = sorted(cluster_ids[list(edge)])
        assert low != high
        cluster_ids[cluster_ids == high] = low
    assert cluster_ids.tolist() == brute_force_clusters(texts, weighted)


@pytest.mark.parametrize("texts_per_tile", [4, 128])
def test_clusters_match_brute_force_regardless_of_tile_size(spark, texts_per_tile):
    texts = make_adversarial_corpus(7)
    docs = table(spark, "documents", list(enumerate(texts)))
    expected = brute_force_clusters(texts)
    clusters = duplicate_classes(docs, texts_per_tile=texts_per_tile)
    assert to_multiset(clusters.drop("doc")) == to_multiset(
        (doc_id, cluster_id, expected.count(cluster_id), doc_id != cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    )


def test_keeps_one_row_per_cluster(spark):
    long_text = random_text(1, 200_000)
    rows = [
        *[
            (1, random_text(2), "pt"),
            (1, random_text(2), "pt"),
            (1, random_text(3)),
            (2, random_text(2).replace("b", "B")),
        ],
        *[
            (3, long_text),
            (4, replace_words(long_text, 7, 150_000)),
            (5, long_text[: len(long_text) // 2]),
        ],
        *[(None, random_text(4)), (6, random_text(4)), (None, random_text(5))],
        *[(7, None), (8, ""), (9, " \n")],
    ]
    deduped_rows = collect_and_check_passthrough(
        drop_near_duplicates(make_documents_df(spark, rows))
    )
    assert to_multiset(row[:2] for row in deduped_rows) == to_multiset(
        rows[n][:2] for n in (0, 2, 4, 6, 7, 9, 10)
    )


def test_identical_rows_are_partially_deduplicated_before_shuffle(spark, capsys):
    deduped = drop_near_duplicates(
        table(spark, "documents", [(1, random_text(1))] * 500 + [(2, random_text(2))])
    )
    deduped.explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out
    assert to_multiset(deduped, "doc_id") == to_multiset([(1,), (2,)])
