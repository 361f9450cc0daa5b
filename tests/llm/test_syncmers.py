import random

import numpy as np
import pytest

from tests.llm.invented import documents, random_text
from wreckoner.llm.syncmers import (
    Fingerprint,
    SyncmerConfig,
    compare_texts,
    fingerprint,
    shared_passages,
)


@pytest.mark.parametrize(
    "syncmers", [SyncmerConfig(), SyncmerConfig(12, 3), SyncmerConfig(255, 8)]
)
def test_anchors_are_windows_with_min_hash_at_either_end(syncmers):
    text = random_text(random.Random(1), 60) + "😀" * 300 + "ab" * 200
    smer_hashes = syncmers.inner_hashes(text).tolist()
    max_offset = syncmers.k - syncmers.s
    windows = [
        smer_hashes[start : start + max_offset + 1]
        for start in range(len(text) - syncmers.k + 1)
    ]
    result = syncmers.of(text)
    assert result.starts.tolist() == [
        n for n, w in enumerate(windows) if min(w) in (w[0], w[-1])
    ]
    assert np.diff(result.starts).max() <= max_offset

    decoded = Fingerprint.decoded(result.encoded())
    assert all(np.array_equal(left, right) for left, right in zip(result, decoded))
    for start, anchor_hash in zip(result.starts, result.hashes):
        assert syncmers.of(text[start : start + syncmers.k]).hashes.tolist() == [
            anchor_hash
        ]


def test_similarity_matches_overlap_fraction(spark):
    rng = random.Random(2)
    text = random_text(rng, 90)
    other = random_text(rng, 90)
    long_text = random_text(rng, 20_000)
    third = len(text) // 3
    cases = [
        (text, text, 1.0),
        (text, text[:-third] + other[:third], 2 / 3),
        (text, other[:third] + text[:third] + other[third : 2 * third], 1 / 3),
        (text, other, 0.0),
        (long_text, long_text[len(long_text) // 2 :], 2 / 3),
        ("no " * 3000, "no " * 1000, 0.5),
        ("short", "short", 1.0),
        ("short", "other", 0.0),
        (None, "", 1.0),
        (text, None, 0.0),
    ]
    docs = documents(
        spark, [(n, *case[:2]) for n, case in enumerate(cases)], "other string"
    )
    result = dict(docs.select("doc_id", compare_texts("text", "other")).collect())
    for n, (left, right, expected) in enumerate(cases):
        assert result[n].likeness == [
            pytest.approx(expected, abs=0.02 * (0 < expected < 1))
        ]
        assert (len(set(result[n].fingerprints)) == 1) == (
            (left or "") == (right or "")
        )


def test_short_text_is_more_similar_to_edited_copy_than_unrelated_text(spark):
    rng, rows = random.Random(4), []
    for length in [*range(30, 101)] * 5:
        text = random_text(rng, 9)[:length]
        other = random_text(rng, 9)[:length]
        rows.append(
            (
                len(rows),
                text,
                text[: length - length // 3] + other[: length // 3],
                other,
            )
        )
    docs = documents(spark, rows, "edited string, other string")
    similarities = compare_texts("text", "edited", "other")["likeness"]
    passages = shared_passages(fingerprint("text"), fingerprint("edited"))
    for (edited_similarity, other_similarity), matches in docs.select(
        similarities, passages
    ).collect():
        assert edited_similarity > max(other_similarity, 0.25)
        assert any(start == other_start for start, other_start, _ in matches)


def test_detects_half_overlap_at_any_text_length(spark):
    rng, rows = random.Random(5), []
    for length in range(2, 160):
        passage, prefix, suffix = (random_text(rng, 12)[:length] for _ in range(3))
        rows.append((length, prefix + passage, passage + suffix, passage))
    docs = documents(spark, rows, "moved string, alone string")
    result = docs.select(compare_texts("text", "moved", "alone")["likeness"]).collect()
    assert all(min(similarities) > 0 for (similarities,) in result)


def test_serialized_fingerprints_locate_shifted_passage(spark):
    rng = random.Random(3)
    passage = random_text(rng, 10)
    prefix = random_text(rng, 7) + "<"
    suffix = ">" + random_text(rng, 12)
    docs = documents(spark, [(1, prefix + passage, passage + suffix)], "other string")
    fingerprints_df = docs.select(
        fingerprint("text").alias("one"), fingerprint("other").alias("other")
    )
    ((start, other_start, length),) = fingerprints_df.select(
        shared_passages("one", "other")
    ).first()[0]
    assert start - other_start == len(prefix)
    assert len(passage) - 70 <= length <= len(passage)
    assert documents(spark, []).select(fingerprint("text")).collect() == []
