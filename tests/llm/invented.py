"""Generators for synthetic text and document DataFrames."""

import random

from wreckoner.sources.tables import create_small_dataframe

SYLLABLES = "ba ke lo mi nu ran sel tor vin da pe ri sto un ül é".split()
SHORT_WORDS = "the of and a to in is it".split()


def words(rng: random.Random, count: int) -> list[str]:
    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(SHORT_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))

    return [random_word() for _ in range(count)]


def lines(rng: random.Random, count: int) -> list[str]:
    return [
        " ".join(words(rng, rng.randint(6, 14))).capitalize() + "."
        for _ in range(count)
    ]


def random_text(rng: random.Random, n_lines: int) -> str:
    return "\n".join(lines(rng, n_lines))


def random_passage(rng: random.Random, n_words: int, n_lines: int) -> str:
    sampled_words = words(rng, n_words)
    return "\n".join(" ".join(sampled_words[i::n_lines]) for i in range(n_lines))


def documents(spark, rows, extra_columns: str = ""):
    """Create a multi-partition DataFrame with doc_id, text and ``extra_columns`` (a DDL string)."""
    return create_small_dataframe(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id long, text string", extra_columns])),
    )
