import os
import random
import zlib
from collections import Counter, defaultdict
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.invented import documents, random_text
from wreckoner.llm import packing
from wreckoner.llm.packing import assemble_sequences, pack_pieces, place, plan_sequences
from wreckoner.llm.tokens import BatchEncoder, token_pieces
from wreckoner.sources.tables import create_small_dataframe

EDGE_CASE_FRAGMENTS = (
    *(
        "it",
        "Word",
        "'s",
        "'LL",
        "ΟΔΟΣ",
        "İ",
        "ß",
        "ǅ",
        "e\u0301",
        "\u0301",
        "Ж",
        "中文",
        "😀",
        "12",
    ),
    *(
        ".",
        ",",
        "!?",
        '"',
        "-",
        "<|endoftext|>",
        "</w>",
        "\0",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
    ),
    *(" ", " ", " ", " ", " ", "\n", "\t", "\v"),
)


def read_tokenizer_definition(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def assert_contiguous(placements, capacity):
    """Assert that (sequence, offset, length) placements are contiguous and fit in ``capacity``.

    Return the number of sequences.
    """
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_encoder_matches_tokenizer(name):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 40)))
        for _ in range(3000)
    ]
    texts += [
        " ".join(f"{chr(n)}{chr(rng.randrange(1400))}a{chr(n)}." for n in range(1400))
    ]
    texts += [random_text(rng, 18_000), None, " "]
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = BatchEncoder(read_tokenizer_definition(name))
    for batch in (texts, [None], ["", ""]):
        slices = encoder.encode(pa.array(batch, pa.string()))
        actual = [
            tokens.tolist()
            for ids, bounds in slices
            for tokens in np.split(ids, bounds[1:-1])
        ]
        assert actual == [
            tokenizer.encode(t or "", add_special_tokens=False).ids for t in batch
        ]


def test_place_pairs_large_pieces_and_uses_best_fit_for_small_pieces():
    lengths = [100, 70, 60, 55, 40, 35, 30, 20, 10]
    assert place(lengths, 100) == (
        [0, 1, 2, 3, 2, 3, 1, 4, 3],
        [0, 0, 0, 0, 60, 55, 70, 0, 90],
    )


def test_sequence_count_is_near_lower_bound():
    rng = random.Random(2)
    lengths = sorted(
        (int(rng.lognormvariate(6.4, 1)) % 4096 + 1 for _ in range(20_000))
    )[::-1]
    n_sequences = assert_contiguous(zip(*place(lengths, 4096), lengths), 4096)
    assert n_sequences <= 1.001 * ceil(sum(lengths) / 4096)


def test_packing_preserves_all_document_tokens(spark, monkeypatch):
    monkeypatch.setattr(packing, "SEQUENCES_PER_SHARD", 100)
    rng, capacity = random.Random(3), 128
    texts = [random_text(rng, rng.randint(1, 6)) for _ in range(300)]
    texts += [None, "", "a " * 127, "a " * 128, random_text(rng, 500)]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs = documents(spark, [(*row, "x") for row in rows], "piece string")
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    expected = []
    for doc_id, text in rows:
        ids = np.uint32(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            expected.append(
                (doc_id, piece, start, ids[start : start + capacity].tobytes())
            )

    layout = plan_sequences(docs, capacity).collect()
    digests = [
        (*piece[:3], len(piece[3]) // 4, zlib.crc32(piece[3])) for piece in expected
    ]
    assert Counter(row[:5] for row in layout) == Counter(digests)
    assert_contiguous(
        [(row.sequence_id, row.offset, row.length) for row in layout], capacity
    )

    packed_df = pack_pieces(token_pieces(docs.repartition(3), capacity), capacity)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in layout:
        sequence = sequences[row.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        assert (
            zlib.crc32(sequence.ids[4 * row.offset :][: 4 * row.length])
            == row.ids_crc32
        )


def test_skewed_doc_id_is_distributed_across_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 100)
    schema = "doc_id long, piece int, length long, key int"
    pieces = create_small_dataframe(spark, [(7, 0, 5, 1)] * 1000, schema)
    packed_rows = pack_pieces(pieces, 10).collect()
    assert len(packed_rows) == 1000 and {row.key for row in packed_rows} == {1}
    assert max(Counter(row.sequence_id >> 20 for row in packed_rows).values()) < 200
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(pieces, 4)


def test_empty_input_returns_no_sequences(spark):
    assert plan_sequences(documents(spark, []), 128).collect() == []
