import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.llm.invented import documents, words
from wreckoner.llm import jaccard, linked_groups, shingle_census
from wreckoner.llm.bitmap_tiles import build_bitmaps
from wreckoner.llm.jaccard import drop_near_duplicates, similar_pairs, similarity_groups
from wreckoner.llm.words import hash_words, build_shingle_sets
from wreckoner.sources.storage import checkpointed
from wreckoner.sources.tables import create_small_dataframe


def shingles(text, width):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(tokens[n : n + width]) for n in range(max(len(tokens) - width + 1, 1))
    } - {()}


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_similarity_groups(rows, width=5, threshold=Fraction(3, 4)):
    sets = [(doc_id, shingles(text, width)) for doc_id, text in set(rows)]
    valid_sets = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in sets
        if shingle_set and doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(valid_sets, 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    ]
    component_ids = reference_components({doc_id for doc_id, _ in sets}, edges)
    return Counter(
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in sets
    )


def make_edge_case_corpus():
    """Build near duplicates above and below the threshold, chains, templates and edge-case rows."""
    rng, texts = random.Random(1), []

    def apply_edits(base, n_edits):
        edited = list(base)
        for _ in range(n_edits):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 2)] = words(rng, rng.randint(1, 2))
        return edited

    for size in (6, 12, 20, 36, 68, 70, 130, 260):
        base = words(rng, size)
        texts += [apply_edits(base, rng.randint(0, 1 + size // 30)) for _ in range(8)]
        texts += [base[: int(size * fraction)] for fraction in (0.5, 0.7, 0.78)]
    cluster_base = words(rng, 130)
    chain_words = words(rng, 500)
    template = words(rng, 80)
    texts += [apply_edits(cluster_base, rng.randint(1, 4)) for _ in range(200)]
    texts += [chain_words[start : start + 100] for start in range(0, 400, 12)]
    texts += [template + words(rng, rng.randint(11, 20)) for _ in range(60)]
    texts += [words(rng, 40)] * 100 + [rng.choices("ab", k=60) for _ in range(40)]
    boundary_text = words(rng, 44)
    long_text = words(rng, 30_000)
    texts += [
        boundary_text,
        boundary_text[:34],
        boundary_text[11:],
        long_text,
        apply_edits(long_text, 300),
    ]
    texts = [" ".join(text) for text in texts]
    texts += [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a\0",
    ]
    rng.shuffle(texts)
    rows = [(7 * n - 100, text) for n, text in enumerate(texts)]
    return [*rows, rows[0], (rows[1][0], texts[2]), (None, texts[3]), (2**62, texts[4])]


def test_groups_match_brute_force(spark):
    rows = make_edge_case_corpus()
    assert Counter(
        similarity_groups(documents(spark, rows)).collect()
    ) == brute_force_similarity_groups(rows)


def test_groups_are_exact_with_small_chunks_and_blocks(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(shingle_census, "BYTES_PER_CHUNK", 50_000)
    monkeypatch.setattr(jaccard, "SHINGLES_PER_BLOCK", 3_000)
    rows = make_edge_case_corpus()
    actual = similarity_groups(documents(spark, rows), width=4, threshold=0.8).collect()
    assert Counter(actual) == brute_force_similarity_groups(rows, 4, Fraction(4, 5))


def test_similar_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SHINGLES_PER_BLOCK", 20_000)
    rows = make_edge_case_corpus()[:-4]
    first_id_by_set, expected = {}, []
    for doc_id, text in rows:
        shingle_set = frozenset(shingles(text, 5))
        if shingle_set and first_id_by_set.setdefault(shingle_set, doc_id) != doc_id:
            expected.append((doc_id, first_id_by_set[shingle_set], 1.0))
    for left, right in combinations(first_id_by_set, 2):
        if (
            similarity := len(left & right)
            / (len(left) + len(right) - len(left & right))
        ) >= 0.75:
            expected.append((first_id_by_set[right], first_id_by_set[left], similarity))
    assert sorted(similar_pairs(documents(spark, rows)).collect()) == sorted(expected)
    assert min(similarity for _, _, similarity in expected) == 0.75


def test_text_shuffle_is_reused_across_passes(spark):
    profiles = shingle_census.profile_shingle_sets(
        documents(spark, [(1, "a"), (2, "a")]), 5, Fraction(3, 4)
    )
    assert [row.n_leading for row in profiles.collect()] == [1, 1]
    final_plan = (
        profiles._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert (final_plan.count("- Exchange"), final_plan.count("ReusedExchange")) == (
        3,
        1,
    )


def test_dedup_keeps_one_document_per_group(spark):
    text = " ".join(words(random.Random(2), 100))
    rows = [
        (3, text),
        (1, text + " more"),
        (1, text + " more"),
        (2, None),
        (4, None),
        (None, text),
    ]
    docs = documents(
        spark, [(*row, 0, "x") for row in rows], "component_id int, `row` string"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 2, 4, None]
    )


def test_empty_input_returns_no_groups(spark):
    assert similarity_groups(documents(spark, [])).collect() == []


def test_shingle_hashing_preserves_intersection_sizes():
    rng = random.Random(3)
    vocabulary = [
        "a",
        "A",
        "a\0",
        "abcdefgh",
        "abcdefghi",
        "12345678abcdefgh",
        "abcdefgh12345678",
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(80)]
    hashed = build_shingle_sets(hash_words(pa.array(texts))[0], 3)
    actual = [
        set(hashes.tolist()) for hashes in np.split(hashed.values, hashed.bounds[1:-1])
    ]
    expected = [shingles(text, 3) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_hamming_distance_is_tight_lower_bound_on_symmetric_difference():
    hashes = np.random.default_rng(4).integers(2**63, size=1400, dtype=np.uint64)
    signatures = build_bitmaps(
        [hashes[shift : shift + 1000] for shift in (0, 0, 100, 400)]
    )
    distances = np.bitwise_count(signatures[1:] ^ signatures[0]).sum(axis=1)
    assert (distances <= [0, 200, 800]).all() and (distances >= [0, 150, 600]).all()


def test_connected_components_handles_long_paths_and_hubs(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(linked_groups, "LINKS_PER_GROUP", 100)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = random.Random(5)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(300, 400)),
        (500, 500),
        (501, 502),
    ]
    rng.shuffle(edges)
    edges_df = create_small_dataframe(spark, edges, linked_groups.LINKS)
    component_ids = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = linked_groups.connected_components(edges_df, checkpointed).collect()
    assert sorted(actual) == sorted(
        item for item in component_ids.items() if item[0] != item[1]
    )
