"""Tests for the quality and toxicity classifiers: finite-difference gradient checks and held-out accuracy."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    create_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    to_arrow_strings,
)
from tiffin.llm import quality_model, queries, recurrent
from tiffin.llm.toxicity import fit_toxicity_model, score_toxicity
from tiffin.llm.training import sample_labelled_docs, sigmoid
from tiffin.llm.word_vectors import DIMENSIONS, fit_word_vectors, pooled

LABELS_SCHEMA = "doc_id BIGINT, label INT"


def assert_gradient(loss_fn, values, gradient):
    for index in np.ndindex(values.shape):
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            values[index] += step
            losses.append(loss_fn())
        assert gradient[index] == pytest.approx(
            (losses[0] - losses[1]) / 2e-6, abs=1e-6
        )


def test_recurrent_gradients():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=initial.shape)
        for name, initial in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    grad_logits = rng.normal(size=4)
    gradients, grad_inputs = recurrent.backward(
        weights, recurrent.forward(weights, inputs), grad_logits
    )
    for values, gradient in [
        (inputs, grad_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        assert_gradient(
            lambda: recurrent.forward(weights, inputs).logits @ grad_logits,
            values,
            gradient,
        )


def test_two_layer_gradients():
    rng = np.random.default_rng(2)
    shapes = {"hidden": (4, 3), "hidden_bias": 3, "output": 3, "output_bias": 1}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(6, 4))
    targets = rng.integers(2, size=6)

    def compute_loss():
        logits = quality_model.forward(weights, inputs)[1]
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in quality_model.compute_gradients(
        weights, inputs, targets
    ).items():
        assert_gradient(compute_loss, weights[name], gradient)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.normal(0, 2, 20_000)
    targets = rng.random(len(logits)) < sigmoid(logits)
    assert quality_model.fit_temperature(3 * logits, targets) == pytest.approx(
        3, rel=0.1
    )


def test_words_with_same_context_have_similar_vectors(spark):
    lines = ["a cat sleeps", "a dog sleeps", "on monday we", "on friday we"] * 20
    vectors = fit_word_vectors(create_df(spark, list(enumerate(lines))))
    cat, dog, monday = pooled(vectors, to_arrow_strings(["cat", "dog", "monday"]))[
        :, 1 : 1 + DIMENSIONS
    ]
    assert cat @ dog > 0.8 > 0.4 > cat @ monday


def test_unseen_words_do_not_share_vectors_with_frequent_words(spark):
    lines = [f"a common{n} sleeps" for n in range(3000)] * 20
    lines += [" ".join(f"rare{line}x{n}" for n in range(1000)) for line in range(300)]
    vectors = fit_word_vectors(create_df(spark, list(enumerate(lines))))
    common_norms, unseen_norms = (
        np.linalg.norm(
            pooled(vectors, to_arrow_strings([f"{stem}{n}" for n in range(3000)]))[
                :, 1 : 1 + DIMENSIONS
            ],
            axis=1,
        )
        for stem in ("common", "unseen")
    )
    assert common_norms.min() > 0.8 > unseen_norms.max() and unseen_norms.mean() < 0.15


def test_training_sample_respects_limit_and_excludes_invalid_or_conflicting_labels(
    spark,
):
    docs = create_df(
        spark,
        [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
    )
    labels = create_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 7), (None, 1)],
        LABELS_SCHEMA,
    )
    assert sorted(
        (row.text, row.label) for row in sample_labelled_docs(docs, labels, 9).collect()
    ) == [("", 0), ("a", 1)]
    assert sample_labelled_docs(docs, labels, 1).count() == 1


def test_detects_unseen_toxic_word_variant_anywhere_in_long_text(spark):
    rng = random.Random(4)

    def insert_toxic_word(text, position, suffix):
        # "grobnik" is a synthetic placeholder for a toxic word stem.
        words = text.split(" ")
        return " ".join([*words[:position], f"grobnik{suffix}", *words[position:]])

    train_rows = [
        (
            n,
            (
                generate_text(n, 120)
                if n % 5
                else insert_toxic_word(
                    generate_text(n, 120), rng.randrange(120), rng.choice("aeiou")
                )
            ),
        )
        for n in range(300)
    ]
    model = fit_toxicity_model(
        create_df(spark, train_rows),
        create_df(spark, [(n, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA),
    )
    long_text = generate_text(999, 20_000)
    toxic_rows = [
        (position, insert_toxic_word(long_text, position, "ers"))
        for position in (0, 23, 24, 31, 32, 9_999, 20_000)
    ]
    scores = score_toxicity(
        create_df(spark, [*toxic_rows, (-1, long_text), *make_edge_case_rows()]), model
    ).collect()
    assert {row.doc_id for row in scores if row.score >= 0.5} == {
        position for position, _ in toxic_rows
    }
    assert len({row.score for row in scores if not row.text}) == 1


def test_detects_toxic_stem_inside_long_unseen_word(spark):
    # "grobnik" is a synthetic placeholder for a toxic word stem.
    train_rows = [
        (
            n,
            (
                generate_text(n, 120)
                if n % 5
                else f"{generate_text(n, n % 119)} grobnik{'aeiou'[n // 5 % 5]} {generate_text(500 + n, 40)}"
            ),
        )
        for n in range(300)
    ]
    model = fit_toxicity_model(
        create_df(spark, train_rows),
        create_df(spark, [(n, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA),
    )
    hashtags = [
        f"#{'stevizogul' * n}{stem}{'pramonuli' * n}"
        for stem in ("grobnik", "kelimo")
        for n in (1, 2, 30)
    ]
    rows = [
        (n, f"{generate_text(998, 50)} {hashtag} {generate_text(999, 50)}")
        for n, hashtag in enumerate(hashtags)
    ]
    assert {
        row.doc_id
        for row in score_toxicity(create_df(spark, rows), model).collect()
        if row.score >= 0.5
    } == {0, 1, 2}


def test_quality_model_handles_edge_cases(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 100)
                if n % 3
                else generate_text(n, 100).replace(" ", " ### ")
            ),
        )
        for n in range(150)
    ]
    labels = create_df(spark, [(n, int(n % 3 > 0)) for n in range(100)], LABELS_SCHEMA)
    docs = create_df(spark, [*rows, *make_edge_case_rows()])
    scores = quality_model.score_quality(
        docs, quality_model.fit_quality_model(docs, labels)
    ).collect()
    assert len(scores) == 150 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert all(
        (row.score >= 0.5) == (row.doc_id % 3 > 0)
        for row in scores
        if row.doc_id in range(150)
    )
    assert len({round(row.score, 9) for row in scores if not row.text}) == 1


@pytest.mark.parametrize(
    ("query", "label", "modulus", "remainder"),
    [
        (queries.quality_classifier, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_held_out_accuracy_with_flipped_held_out_labels(
    spark, larger_dir, tmp_path, query, label, modulus, remainder
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % modulus == remainder

    true_labels = dict(read_sample_rows(larger_dir, "labels", "doc_id", label))
    corrupted_labels = [
        (doc_id, value ^ is_held_out(doc_id)) for doc_id, value in true_labels.items()
    ]
    create_df(spark, corrupted_labels, f"doc_id BIGINT, {label} INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{larger_dir}/documents.parquet")

    rows = query(spark, str(tmp_path)).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.95
    )
