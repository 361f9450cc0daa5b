import random
from collections import Counter, defaultdict

import xxhash
from pyspark.sql.functions import lit

from tests.llm.invented import documents, lines, random_passage, random_text
from wreckoner.llm import line_chunks
from wreckoner.llm.line_chunks import remove_repeated_chunks


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def longest_common_run(left, left_start, right, right_start):
    limit = min(len(left) - left_start, len(right) - right_start)
    length = next(
        (n for n in range(limit) if left[left_start + n] != right[right_start + n]),
        limit,
    )
    return left[left_start : left_start + length]


def reference_chunk_dedup(rows):
    def sort_key(row):
        return (
            row[0] is None,
            row[0],
            to_signed_int64(xxhash.xxh64_intdigest(row[1].encode(), seed=42)),
        )

    seen, results = defaultdict(list), {}
    for doc_id, text in sorted(
        {row for row in rows if row[1] is not None}, key=sort_key
    ):
        doc_lines, removed_indices = text.split("\n"), set()
        for start, line in enumerate(doc_lines):
            run = max(
                (
                    longest_common_run(doc_lines, start, *occurrence)
                    for occurrence in seen[line]
                ),
                key=len,
                default=[],
            )
            content = "\n".join(run)
            if (len(run) >= 2 and len(content) >= 40) or len(content.split()) > 50:
                removed_indices.update(range(start, start + len(run)))
            seen[line].append((doc_lines, start))
        kept_lines = [
            line for n, line in enumerate(doc_lines) if n not in removed_indices
        ]
        n_lines = text.count("\n") + 1
        results[doc_id, text] = (
            doc_id,
            "\n".join(kept_lines),
            n_lines,
            n_lines - len(kept_lines),
        )
    return [results.get(row, (row[0], None, 0, 0)) for row in rows]


def test_dedup_matches_sequential_reference(spark, as_if_large):
    rng = random.Random(1)
    passages = [random_text(rng, n) for n in (2, 5, 12, 30)] + [
        "",
        "a\nb\nc\nd\ne",
        "Same line.\n" * 30,
    ]
    texts = [
        "\n".join(
            rng.choice([random_text(rng, rng.randint(1, 6)), *passages])
            for _ in range(4)
        )
        for _ in range(150)
    ]
    texts += [
        texts[0],
        None,
        "",
        "\n\n\n",
        "One line " * 20,
        "One line " * 20,
        random_text(rng, 30_000),
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (3, texts[4]),
        (None, texts[5]),
        (None, "x\r\ny"),
    ]
    result = remove_repeated_chunks(documents(spark, rows)).collect()
    assert Counter(map(tuple, result)) == Counter(reference_chunk_dedup(rows))


def test_removes_shifted_passage_and_keeps_unique_lines(spark):
    rng = random.Random(2)
    passage = lines(rng, 60)
    unique_lines = [(lines(rng, shift), lines(rng, 3)) for shift in range(8)]
    texts = ["\n".join(prefix + passage + suffix) for prefix, suffix in unique_lines]
    result = sorted(
        remove_repeated_chunks(documents(spark, enumerate(texts))).collect()
    )
    assert result[0].text == texts[0]
    for doc_id, (prefix, suffix) in list(enumerate(unique_lines))[1:]:
        assert result[doc_id].n_removed_lines >= 50
        kept_lines = result[doc_id].text.split("\n")
        assert [line for line in kept_lines if line not in passage] == prefix + suffix


def test_fully_removes_duplicate_passages_over_fifty_words_in_any_context(spark):
    rng, texts, expected = random.Random(4), [], []
    for n_words, n_lines in [(50, 1), *((51, n) for n in (1, 2, 3, 4, 5, 6, 51))]:
        passage = random_passage(rng, n_words, n_lines)
        for copy_idx in range(9):
            prefix = lines(rng, copy_idx % 3)
            suffix = lines(rng, copy_idx // 3)
            texts.append("\n".join([*prefix, passage, *suffix]))
            expected.append(
                "\n".join(prefix + suffix) if copy_idx and n_words > 50 else texts[-1]
            )
    result = sorted(
        remove_repeated_chunks(documents(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in result] == expected


def test_dedup_is_exact_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_rolling_hash", lambda chunk: lit(0))
    rng = random.Random(5)
    line_pool = [
        "",
        "",
        "a",
        "é😀" * 9,
        "b" * 19,
        "c" * 20,
        *lines(rng, 2),
        random_passage(rng, 51, 1),
    ]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 12)))) for n in range(100)
    ]
    rows += [(100, "\n" * 40), (101, "\n" * 39), (102, "\n" * 40)]
    result = remove_repeated_chunks(documents(spark, rows)).collect()
    assert sorted(map(tuple, result)) == reference_chunk_dedup(rows)


def test_short_single_line_dedup_is_opt_in(spark):
    first, repeated, last = lines(random.Random(3), 3)
    docs = documents(spark, [(1, f"{first}\n{repeated}"), (2, f"{repeated}\n{last}")])
    assert (
        sorted(row[:2] for row in remove_repeated_chunks(docs).collect())
        == docs.collect()
    )
    assert (
        max(remove_repeated_chunks(docs, min_lines=1, min_chars=1).collect()).text
        == last
    )


def test_preserves_extra_columns_and_uses_no_python_udfs(spark):
    extra_columns = (
        "chunk int, document string, `row` int, n_lines string, `a.b` map<int, int>"
    )
    result = remove_repeated_chunks(
        documents(spark, [(1, "a\nb", 2, "c", 3, "d", {4: 5})], extra_columns)
    )
    assert result.collect() == [(1, "a\nb", 2, "c", 3, {4: 5}, 2, 0)]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()
