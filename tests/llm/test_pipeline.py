import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.invented import documents, lines, random_passage, random_text, words
from tests.llm.test_packing import read_tokenizer_definition
from wreckoner.llm.packing import assemble_sequences
from wreckoner.sources.storage import write_table
from wreckoner.sources.tables import create_small_dataframe

EXTRA_COLUMNS = "lang string, source string, n_chars long, `row` int, n_lines int, accepted int, size int"


def write_tables(spark, output_dir, texts, labels):
    rows = [
        (n, text, "en", "ab"[(n or 0) % 2], len(text or ""), 1, 2, 3, 4)
        for n, text in texts
    ]
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return write_table(
        documents(spark, rows, EXTRA_COLUMNS), f"{output_dir}/documents.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    texts = {n: random_text(rng, rng.randint(5, 30)) for n in range(60)}
    texts |= {n: " ".join(words(rng, 150)) for n in range(60, 80)}
    # Synthetic low-quality documents.
    texts |= {n: "### ".join(words(rng, 80)) for n in range(80, 100)}
    passage = random_text(rng, 20)
    texts |= {100: texts[0], 101: texts[60] + " more", 102: None, 103: ""}
    texts |= {
        104: f"{random_text(rng, 9)}\n{passage}",
        105: f"{passage}\n{random_text(rng, 9)}",
    }
    rows = [*texts.items(), (1, texts[1]), (None, random_text(rng, 9))]
    docs = write_tables(
        spark, tmp_path, rows, [(n, int(n < 80)) for n in range(20, 95)]
    )

    schema, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = write_table(stage(spark, docs, str(tmp_path)), f"{tmp_path}/{name}")
        results.append(docs.collect())
    accepted, line_deduped, near_deduped, mixed, _ = (
        Counter(r.doc_id for r in rows) for rows in results
    )

    assert accepted == Counter([*range(80), 1, 100, 101, 104, 105, None])
    assert accepted - line_deduped == Counter([100])
    shortened_ids = [
        row.doc_id for row in results[1] if row.text != texts.get(row.doc_id, row.text)
    ]
    assert shortened_ids == [105] and all(
        row.n_chars == len(row.text) for row in results[1]
    )
    assert line_deduped - near_deduped == Counter([1, 101])
    assert set(results[3]) < set(results[2]) and max(mixed.values()) == 2
    assert {row[-4:] for row in results[3]} == {(1, 2, 3, 4)}
    assert Counter(row.doc_id for row in results[4] if row.piece == 0) == mixed


def test_line_dedup_keeps_only_first_occurrence_of_short_passage(spark, tmp_path):
    rng, texts, expected = random.Random(2), [], []
    for n_lines in (1, 2, 3):
        passage = random_passage(rng, 51, n_lines)
        for copy_idx in range(6):
            prefix = lines(rng, copy_idx)
            suffix = lines(rng, 5 - copy_idx)
            texts.append("\n".join([*prefix, passage, *suffix]))
            expected.append("\n".join(prefix + suffix) if copy_idx else texts[-1])
    docs = write_tables(spark, tmp_path, enumerate(texts), [])
    stage = dict(corpus_pipeline.STAGES)["line_dedup"]
    result = sorted(stage(spark, docs, str(tmp_path)).collect())
    assert [(row.text, row.n_chars) for row in result] == [
        (text, len(text)) for text in expected
    ]


def test_final_stage_outputs_token_ids_for_every_sequence(spark, tmp_path, as_if_large):
    rng = random.Random(3)
    texts = [
        (n, random_text(rng, n_lines)) for n, n_lines in enumerate((1, 20, 90, 600))
    ]
    texts += [
        texts[1],
        (2, random_text(rng, 5)),
        (None, random_text(rng, 5)),
        (4, None),
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    expected = Counter()
    actual = Counter()
    for doc_id, text in texts:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        expected.update(
            (doc_id, ids[start : start + 4096]) for start in range(0, len(ids), 4096)
        )

    _, stage = corpus_pipeline.STAGES[-1]
    packed_df = stage(spark, documents(spark, texts), str(tmp_path))
    for row in assemble_sequences(packed_df).collect():
        pieces = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual.update(zip(row.doc_ids, (tuple(piece.tolist()) for piece in pieces)))
    assert actual == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
