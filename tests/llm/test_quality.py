from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from molspark.llm import crf, plans
from molspark.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from molspark.llm.quality_rules import apply_quality_rules, fit_line_model
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_junk_text,
    make_edge_case_documents,
    make_prose,
    split_words,
)
from tests.support import assert_same_rows, frame, to_tuples

LABEL_SCHEMA = "doc_id bigint, label int"
TRAINING_ROWS = [
    (n, make_prose(n, 20 + n) if n % 5 else make_junk_text(n // 5, 20 + n))
    for n in range(200)
]
EDGE_CASE_LABELS = [
    (None, 1),
    (9001, None),
    (9011, 1),
    (9011, 1),
    (9011, 0),
    (777_777, 0),
]


@pytest.fixture(scope="module")
def labelled(spark):
    labels = [(n, int(n % 5 > 0)) for n, _ in TRAINING_ROWS] + EDGE_CASE_LABELS
    return documents(spark, TRAINING_ROWS + make_edge_case_documents()), frame(
        spark, labels, LABEL_SCHEMA
    )


def make_random_model_and_features():
    rng = np.random.default_rng(1)
    weights = (rng.normal(0, 0.3, shape) for shape in (1, 9, (3, 9)))
    rows = [
        [(0, 0.5), (3, -1.0), (8, 2.0)],
        [(4, 1.0)],
        [(0, 1.0), (1, 1.0), (2, 0.25), (3, 1.0)],
    ]
    entry_type = pa.struct({"feature": pa.int32(), "value": pa.float32()})
    return (
        QualityModel(*weights, np.array([], str)),
        rows,
        pa.array(rows, pa.list_(entry_type)),
    )


def test_linear_time_score_matches_pairwise_sum():
    model, rows, vectors = make_random_model_and_features()
    for row, probability in zip(rows, model.probabilities(vectors)):
        logit = model.bias[0] + sum(model.weights[i] * x for i, x in row)
        for (i, x), (j, y) in combinations(row, 2):
            logit += model.factors[:, i] @ model.factors[:, j] * x * y
        assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


def test_factorization_machine_gradients_match_finite_differences():
    model, _, vectors = make_random_model_and_features()
    labels = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.probabilities(vectors))).mean()

    parameters = [model.bias, model.weights, model.factors]
    for values, gradient in zip(parameters, model.gradients(vectors, labels)):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_classifier_separates_unseen_prose_from_junk_and_scores_edge_cases(
    spark, labelled, tmp_path
):
    fit_quality_model(*labelled, metadata=["lot"]).save(spark, f"{tmp_path}/model")
    model = QualityModel.load(spark, f"{tmp_path}/model")
    unseen_rows = [
        (n, make_junk_text(n // 2) if n % 2 else make_prose(n))
        for n in range(1000, 1040)
    ]
    scored_df = score_quality(
        documents(spark, unseen_rows + make_edge_case_documents()), model
    )
    assert_extra_columns_preserved(scored_df, ["score"])
    rows = to_tuples(scored_df.select("doc_id", "score", "predicted"))
    assert Counter(row[0] for row in rows) == Counter(
        n for n, _ in unseen_rows + make_edge_case_documents()
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) for _, score, predicted in rows
    )
    filtered_df = filter_by_quality_score(documents(spark, unseen_rows), model)
    assert_same_rows(
        filtered_df.select("doc_id", "score"),
        [(n, "mine") for n in range(1000, 1040, 2)],
    )


def test_training_is_independent_of_partitioning(labelled):
    docs_df, labels_df = labelled
    first_model, second_model = (
        fit_quality_model(docs_df.repartition(n), labels_df, max_training_rows=50)
        for n in (1, 7)
    )
    assert np.array_equal(first_model.weights, second_model.weights)


def test_classifier_without_training_data_defaults_to_high_quality(spark):
    model = fit_quality_model(documents(spark, []), frame(spark, [], LABEL_SCHEMA))
    assert score_quality(documents(spark, []), model).count() == 0
    assert score_quality(
        documents(spark, [(1, None)]), model
    ).first().score == pytest.approx(0.8)


def test_held_out_accuracy_on_sample_corpus(spark, medium):
    labels = {row.doc_id: row.quality for row in medium.rows("labels")}
    scored_rows = plans.quality_scores(spark, medium.folder).where("held_out").collect()
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scored_rows
        if row.doc_id in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97


def test_viterbi_and_gradients_match_brute_force():
    rng = np.random.default_rng(2)
    emissions = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = np.array([0, 1, 1, 5, 10])
    labels = rng.integers(3, size=10)
    best_path = []
    emission_grad = np.zeros((10, 3))
    transition_grad = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        positions = np.arange(start, end)
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        scores = [
            emissions[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
            for path in paths
        ]
        best_path += paths[np.argmax(scores)].tolist()
        probabilities = np.exp(scores) / np.exp(scores).sum()
        for path, weight in [*zip(paths, probabilities), (labels[positions], -1)]:
            emission_grad[positions, path] += weight
            np.add.at(transition_grad, (path[:-1], path[1:]), weight)
    assert crf.viterbi(emissions, transitions, offsets).tolist() == best_path
    gradients = crf.loss_gradients(emissions, transitions, offsets, labels)
    assert np.allclose(gradients[0], emission_grad) and np.allclose(
        gradients[1], transition_grad
    )


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_rules_match_reference_counts_and_label_lines(spark, labelled):
    menu = make_junk_text(0, 12)
    article = make_prose(501, 200)
    rows = [
        (1, f"{menu}\n{article}\n{make_junk_text(1, 12)}"),
        (2, f"{make_junk_text(2, 150)}\n{make_prose(502, 30)}"),
        (3, "a b c\n\n\na b c\na b c \nb c a b"),
        *make_edge_case_documents(),
    ]
    result_df = apply_quality_rules(documents(spark, rows), fit_line_model(*labelled))
    assert_extra_columns_preserved(result_df)
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert_same_rows(
        result_df.select("doc_id", *metric_columns),
        [(n, *reference_counts(t)) for n, t in rows],
    )
    by_id = {row.doc_id: row for row in result_df.collect()}
    assert by_id[1].content == article and by_id[1].kept and by_id[9007].kept
    assert not by_id[2].base_failed and not by_id[2].kept
    assert (by_id[9001].content_share, by_id[9001].kept) == (0, False)


def test_rules_without_training_data_label_all_lines_as_content(spark):
    model = fit_line_model(documents(spark, []), frame(spark, [], LABEL_SCHEMA))
    assert apply_quality_rules(documents(spark, []), model).count() == 0
    assert (
        apply_quality_rules(documents(spark, [(1, make_junk_text(0))]), model)
        .first()
        .content_share
        == 1
    )


def test_rules_agree_with_sample_corpus_labels(spark, medium):
    labels = {row.doc_id: row.quality for row in medium.rows("labels")}
    rows = plans.rule_verdicts(spark, medium.folder).where("NOT base_failed").collect()
    assert (
        np.mean(
            [row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels]
        )
        >= 0.98
    )
