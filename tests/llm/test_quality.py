import numpy as np
import pyarrow as pa
import pytest

from cratewise.llm.arrays import lengths_to_offsets
from cratewise.llm.attention import GatedAttention, TrainingSettings
from cratewise.llm.quality import (
    QualitySettings,
    drop_low_quality,
    encode_passages,
    fit_quality,
    score_quality,
)
from cratewise.runtime import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_low_quality_text,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)

PASSAGE_LENGTH = 64


def make_essay(doc_id: int) -> str:
    """Generate an essay, replacing one passage with low-quality text in every third essay."""
    passages = [prose(100 * doc_id + n, PASSAGE_LENGTH) for n in range(1 + doc_id % 8)]
    if doc_id % 3 == 0:
        passages[corrupted_passage_index(doc_id)] = " ".join(
            make_low_quality_text(doc_id, 2 * PASSAGE_LENGTH).split()[:PASSAGE_LENGTH]
        )
    return "\n".join(passages)


def corrupted_passage_index(doc_id: int) -> int:
    return doc_id // 8 % (1 + doc_id % 8)


ESSAYS = [(doc_id, make_essay(doc_id)) for doc_id in range(400)]


def create_labels_df(spark, doc_ids):
    labels = [(n, None if n is None else int(n % 3 > 0)) for n in doc_ids]
    return create_literal_df(spark, labels, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(
        create_documents_df(spark, ESSAYS), create_labels_df(spark, range(300))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bag_offsets = lengths_to_offsets([1, 4, 2])
    labels = np.array([1, 0, 1])
    instances = rng.normal(size=(7, 5))
    network = GatedAttention.untrained(5, 3, rng)

    def compute_loss() -> float:
        probabilities = network.forward(instances, bag_offsets).chance
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in vars(
        network.gradient(instances, bag_offsets, labels)
    ).items():
        for index in np.ndindex(gradient.shape):
            baseline_loss = compute_loss()
            getattr(network, name)[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            getattr(network, name)[index] -= 1e-7


def test_every_text_has_passages_encoded_independently_of_its_batch():
    texts = pa.array(
        ["", prose(1, 64), prose(2, 65), " ", prose(2, 65), prose(3, 6_400)]
    )
    features, bag_offsets = encode_passages(texts, QualitySettings())
    assert np.diff(bag_offsets).tolist() == [1, 1, 2, 1, 2, 100]
    assert not features[0].any()
    assert np.array_equal(
        features[2:4], encode_passages(texts[2:3], QualitySettings())[0]
    )


def test_attention_identifies_corrupted_passage_in_held_out_essays(spark, model):
    scored_rows = score_quality(
        create_documents_df(spark, ESSAYS[300:]), model
    ).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 3 > 0) for row in scored_rows)
    assert all(
        row.key_passage == corrupted_passage_index(row.doc_id)
        for row in scored_rows
        if row.doc_id % 3 == 0
    )


def test_scoring_does_not_truncate_long_texts(spark, model):
    rows = [
        (1, prose(1, 1_280)),
        (2, f"{prose(1, 1_280)} {make_low_quality_text(0, 128)}"),
    ]
    assert collect_sorted_rows(
        drop_low_quality(create_documents_df(spark, rows), model, 0.7), "doc_id"
    ) == [(1,)]


def test_fit_respects_max_passages_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    passage_counts = []
    original_fit = TrainingSettings.fit
    monkeypatch.setattr(
        TrainingSettings,
        "fit",
        lambda *args: passage_counts.append(len(args[1])) or original_fit(*args),
    )
    settings = QualitySettings(max_passages=200, training=TrainingSettings(steps=20))
    labels_df = create_labels_df(spark, range(300))
    model_a, model_b = (
        fit_quality(
            create_documents_df(spark, ESSAYS, num_partitions),
            labels_df,
            settings=settings,
        )
        for num_partitions in (1, 5)
    )
    assert np.array_equal(model_a.network.embed, model_b.network.embed)
    assert 192 <= passage_counts[0] == passage_counts[1] <= 200


def test_fit_score_and_filter_handle_edge_cases_and_preserve_columns(spark):
    input_df = with_conflicting_columns(
        create_documents_df(spark, ESSAYS[:60] + EDGE_CASE_ROWS)
    )
    labels_df = create_labels_df(
        spark, [*range(60), *(row[0] for row in EDGE_CASE_ROWS)]
    )
    fitted_model = fit_quality(
        input_df,
        labels_df,
        settings=QualitySettings(training=TrainingSettings(steps=50)),
    )
    scores = collect_sorted_rows(
        score_quality(input_df, fitted_model), "doc_id", "score"
    )
    assert len(scores) == 60 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len({score for doc_id, score in scores if doc_id in (900, 901, 902)}) == 1
    assert len({score for doc_id, score in scores if doc_id == 906}) == 1
    filtered_df = drop_low_quality(input_df, fitted_model, 0.7)
    assert filtered_df.columns == input_df.columns
    assert filtered_df.count() == sum(score >= 0.7 for _, score in scores)


def test_score_defaults_to_one_without_training_data(spark):
    untrained_model = fit_quality(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert collect_sorted_rows(
        score_quality(create_documents_df(spark, ESSAYS[:1]), untrained_model), "score"
    ) == [(1.0,)]
    assert (
        score_quality(create_documents_df(spark, []), untrained_model).collect() == []
    )
