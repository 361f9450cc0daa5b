import random
import re
from collections import Counter

import pytest

from tests.llm.invented import documents
from wreckoner.llm.mixing import mix_sources, plan_mix


def reference_source_targets(sizes):
    """Compute targets capped at 3x each source's size, iteratively redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: remaining * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            s: 3 * sizes[s] for s, target in targets.items() if target > 3 * sizes[s]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_targets_are_redistributed_and_met_within_tolerance(spark, without_broadcasts):
    rng = random.Random(1)
    counts = {
        "a": 20,
        "B": 9000,
        "c": 3000,
        "é": 700,
        "😀": 2000,
        "～": 1500,
        None: 2500,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "wo\xa0rd\t" * rng.randint(1, 9), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        (None, "x y", "c"),
        (-1, None, "c"),
        (-2, " \n", "blank"),
        (-3, "", "B"),
    ]
    result = plan_mix(documents(spark, rows, "source string"), (5, 2, 1)).collect()

    assert Counter(row[:3] for row in result) == Counter(rows)
    sizes, sampled_sizes = Counter(), Counter()
    for row in result:
        assert row.size == len(re.findall(r"[^ \t-\r]+", row.text or ""))
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = reference_source_targets(sizes)
    for row in result:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            row.copies <= 3
            and abs(row.copies - row.target / (row.source_size or 1)) < 1
        )
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
    assert sampled_sizes["a"] == 3 * sizes["a"]


def test_mix_matches_plan_regardless_of_partitioning(spark):
    rows = [(n, "a b c", "xyz"[n % 3], n) for n in range(300)] + [
        (300, "w " * 300_000, "z", 0)
    ]
    docs = documents(spark, rows, "source string, copies int")
    settings = {"weights": {"x": 3, "y": 1}, "share": 0.003}
    planned_copies = {
        row.doc_id: row.copies for row in plan_mix(docs, **settings).collect()
    }
    mixed = mix_sources(docs.repartition(5), **settings).collect()
    assert Counter(map(tuple, mixed)) == Counter(
        {row: planned_copies[row[0]] for row in rows}
    )
    assert {row.source for row in mixed} == {"x", "y"}


def test_empty_input_returns_empty_mix(spark):
    assert plan_mix(documents(spark, [], "source string"), (5, 2, 1)).collect() == []
