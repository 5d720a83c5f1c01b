import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from fairlake.llm import queries
from fairlake.llm.documents import is_held_out, read_table
from fairlake.llm.language import fit_language_model, identify_languages
from fairlake.llm.recurrent import (
    PADDING,
    RecurrentNetwork,
    Windows,
    init_input_weights,
    init_weights,
)
from fairlake.llm.samples import sample_by_class
from fairlake.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import MEDIUM, SMALL, create_df

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    initial_weights = init_weights(rng, 3, 2) | {
        "table": init_input_weights(rng, 1.0, 4, 3)
    }
    return {name: values.astype(np.float64) for name, values in initial_weights.items()}


def test_backpropagation_matches_finite_differences(weights):
    symbols = np.array([[0, 3], [1, 2], [2, PADDING], [1, PADDING]])
    d_outputs = np.random.default_rng(1).normal(size=(2, *symbols.shape))
    d_table, gradients = RecurrentNetwork(
        weights["table"], weights
    ).outputs_and_gradient(symbols)[1](d_outputs)

    def compute_loss():
        return (
            RecurrentNetwork(weights["table"], weights).outputs(symbols) * d_outputs
        ).sum()

    for name, gradient in (gradients | {"table": d_table}).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_network_ignores_padding_and_is_bidirectional(weights):
    symbols = np.array([[0, 1, 2, PADDING], [3, 1, 2, PADDING], [0, 1, 3, PADDING]]).T
    network = RecurrentNetwork(weights["table"], weights)
    outputs = network.outputs(symbols)
    assert np.allclose(outputs[:, :3], network.outputs(symbols[:3]))
    assert len(set(outputs[0, 1])) == 3


def test_windows_overlap_and_cover_every_symbol():
    windows = Windows.over(np.array([0, 2, 8, 4]), length=4, stride=3)
    spans = list(zip(windows.owners, windows.starts, windows.ends))
    assert spans == [(1, 0, 2), (2, 2, 6), (2, 5, 9), (2, 8, 10), (3, 10, 14)]


def test_sample_is_bounded_and_keeps_rare_classes(spark):
    label = when(col("id") < 5, "rare").when(col("id") > 100, "common")
    df = spark.range(20_000).select(col("id").alias("doc_id"), label.alias("label"))
    counts = dict(
        sample_by_class(df, "label", 500, seed=0).groupBy("label").count().collect()
    )
    assert counts.pop("rare") == 5 and 400 < counts.pop("common") <= 495 and not counts


def test_identifies_languages_of_held_out_documents(spark):
    held_out_df = queries.languages(spark, SMALL).filter("held_out")
    joined_df = held_out_df.join(read_table(spark, SMALL), "doc_id")
    assert (
        joined_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.97
    )


def test_language_identification_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    model = fit_language_model(docs, steps=5)
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {1, 2, 3, None}
    assert identify_languages(make_empty_documents(spark), model).collect() == []
    untrained_predictions_df = identify_languages(
        docs, fit_language_model(make_empty_documents(spark))
    )
    assert {row[1:] for row in untrained_predictions_df.collect()} == {("und", 0)}


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    scored_df = queries.toxicity(spark, MEDIUM).filter("held_out")
    joined_df = scored_df.join(read_table(spark, MEDIUM, "labels"), "doc_id")
    positive_rates = dict(joined_df.groupBy("toxic").avg("predicted").collect())
    # About 7% of the texts labelled toxic contain no insult, which limits recall.
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_toxicity_model(spark, tmp_path):
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = read_table(spark, SMALL, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, SMALL).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    baseline_model, flipped_model = (
        queries.toxicity_model(spark, str(folder)) for folder in (SMALL, tmp_path)
    )
    assert all(
        np.array_equal(flipped_model.weights[name], expected)
        for name, expected in baseline_model.weights.items()
    )


def test_detects_unseen_insult_variant_at_end_of_long_text(spark):
    # The insults are made up.
    texts = [
        f"{generate_text(i, 50)} {f'zorkwit{i % 5} ' * (i < 40)}{generate_text(-i, 30)}"
        for i in range(200)
    ]
    labels_df = create_df(spark, [(i, int(i < 40)) for i in range(200)], LABEL_SCHEMA)
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    long_text = generate_text(1000, 20_000)
    non_toxic_df = drop_toxic(
        documents(spark, [long_text, f"{long_text} ZORKWITS!"]), model
    )
    assert [row.doc_id for row in non_toxic_df.collect()] == [0]


@pytest.mark.parametrize(
    "labels", [[], [(4, 1)], [(4, 0), (5, 1), (5, 0), (1, 1), (None, None)]]
)
def test_toxicity_scoring_handles_edge_cases_and_empty_input(spark, labels):
    docs = make_edge_case_documents(spark)
    model = fit_toxicity_model(docs, create_df(spark, labels, LABEL_SCHEMA), steps=6)
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert all(row.score == 0 for row in rows if row.doc_id in (1, 2, 3))
    assert score_toxicity(make_empty_documents(spark), model).collect() == []
