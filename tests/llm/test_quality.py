import random

import numpy as np
import pytest

from tests.llm.invented import documents, random_text, words
from wreckoner.llm.quality import CoTrainingConfig, co_train
from wreckoner.sources.tables import read_table, create_small_dataframe

LABEL_SCHEMA = "doc_id long, quality int"
METADATA_COLUMNS = "source string, lang string"


def test_classifies_held_out_documents_accurately(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = co_train(docs, labels.filter("doc_id % 3 > 0"))
    held_out = (
        model.score(docs).join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    )
    assert np.mean([row.accepted == row.quality for row in held_out]) >= 0.95
    assert np.mean([(row.quality_score - row.quality) ** 2 for row in held_out]) < 0.04
    assert len(model.passed_on) == 3 and all(
        counts["content"] > 100 for counts in model.passed_on
    )


def test_metadata_pseudo_labels_train_content_view_on_unlabelled_spam(spark):
    # The spam is synthetic. Only the uppercase variant is labelled, and all spam in the
    # training data comes from one source.
    rng = random.Random(1)

    def make_uppercase_spam():
        return "\n".join("!! ".join(words(rng, 10)).upper() for _ in range(8))

    def make_numeric_spam():
        return random_text(rng, 8).replace(" ", f" {rng.randrange(10**4)}% ", 30)

    rows = [(random_text(rng, 8), "news") for _ in range(500)]
    rows += [(make_uppercase_spam(), "spam") for _ in range(200)]
    rows += [(make_numeric_spam(), "spam") for _ in range(200)] + [
        (make_numeric_spam(), "new") for _ in range(20)
    ]
    docs = documents(
        spark, [(n, *row, "en") for n, row in enumerate(rows)], METADATA_COLUMNS
    )
    labels = create_small_dataframe(
        spark, [(n, int(n < 500)) for n in range(300, 700)], LABEL_SCHEMA
    )

    def mean_score(rounds):
        model = co_train(
            docs.filter("source != 'new'"), labels, CoTrainingConfig(rounds=rounds)
        )
        return (
            model.score(docs.filter("source = 'new'"))
            .agg({"content_score": "avg"})
            .first()[0]
        )

    assert mean_score(rounds=2) < 0.2 < 0.5 < mean_score(rounds=0)


def test_handles_edge_case_rows_with_capped_training_sample(spark):
    rng = random.Random(2)
    texts = [
        random_text(rng, 5) if n % 2 else "$$$ " * rng.randint(5, 50)
        for n in range(120)
    ]
    rows = [(n, text, "a", "en", 0) for n, text in enumerate(texts)]
    rows += [
        rows[1],
        (None, texts[1], None, None, 0),
        (200, random_text(rng, 10_000), "a", "en", 0),
    ]
    rows += [(n, text, "a", "en", 0) for n, text in enumerate([None, "", " \n"], 201)]
    docs = documents(spark, rows, f"{METADATA_COLUMNS}, accepted int")
    labels = [(n, n % 2) for n in range(100)] + [
        (0, 0),
        (2, None),
        (None, 1),
        (201, 1),
        (999, 0),
    ]
    config = CoTrainingConfig(rounds=1, max_labelled=60, max_guessed=5)
    model = co_train(docs, create_small_dataframe(spark, labels, LABEL_SCHEMA), config)

    scored = model.score(docs).collect()
    assert len(scored) == len(rows) and all(
        0 <= row.quality_score <= 1 for row in scored
    )
    assert all(
        row.quality_score == 0 for row in scored if row.doc_id in (201, 202, 203)
    )
    accepted = model.keep_accepted(docs).collect()
    assert sorted(r for r in accepted if r.doc_id in range(120)) == sorted(
        [*rows[1:120:2], rows[1]]
    )


@pytest.mark.parametrize(
    "rows, labels, score", [([], [], 0.5), ([(1, "a", "b", "c")], [(1, 1)], 2 / 3)]
)
def test_predicts_base_rate_when_a_class_is_missing(spark, rows, labels, score):
    model = co_train(
        documents(spark, rows, METADATA_COLUMNS),
        create_small_dataframe(spark, labels, LABEL_SCHEMA),
    )
    prediction = model.score(
        documents(spark, [(5, "any text", "a", "en")], METADATA_COLUMNS)
    ).first()
    assert prediction.quality_score == pytest.approx(score) and prediction.accepted
