"""Test the FTRL-Proximal learner and the toxicity model's sparsity and held-out accuracy."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from nudgescan.llm.queries import toxicity_scores
from nudgescan.llm.toxicity import (
    FtrlLearner,
    FtrlSettings,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from nudgescan.llm.word_grams import hashed_features
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    random_words,
    read_table_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_synthetic_comments(seed, count):
    """Generate documents and labels where only the skip-gram "you <any word> turnip" is toxic.

    Non-toxic documents contain the same two words further apart.
    """
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        words = random_words(rng, 30, 5000)
        position = rng.randrange(15)
        toxic = doc_id % 2
        words[position], words[position + (2 if toxic else 9)] = "you", "turnip"
        rows.append((doc_id, " ".join(words), toxic))
    return [row[:2] for row in rows], [row[::2] for row in rows]


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = generate_synthetic_comments(1, 400)
    docs += [(1000, None), (None, "no id"), docs[0], (1001, "")]
    labels += [(1000, 1), (None, 1), (0, None), (1, 1), (1001, 0), (2, 7)]
    return train_toxicity(
        with_conflicting_columns(create_documents_df(spark, docs)),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def test_learner_matches_published_ftrl_update_rule():
    settings = FtrlSettings(alpha=0.3, beta=1, l1=0.8, l2=0.5)
    rng = random.Random(2)
    learner = FtrlLearner(30, settings)
    z = defaultdict(float)
    n = defaultdict(float)

    def reference_weight(i):
        magnitude = max(abs(z[i]) - settings.l1, 0)
        return -math.copysign(magnitude, z[i]) / ((1 + math.sqrt(n[i])) / 0.3 + 0.5)

    for _ in range(100):
        example = {i: rng.random() for i in rng.sample(range(30), 5)}
        label = int(min(example) < 4)
        learner.learn(np.array(list(example)), np.array(list(example.values())), label)
        error = (
            1
            / (1 + math.exp(-sum(reference_weight(i) * x for i, x in example.items())))
            - label
        )
        for i, x in example.items():
            sigma = (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])) / 0.3
            z[i] += error * x - sigma * reference_weight(i)
            n[i] += (error * x) ** 2
    assert learner.weights() == pytest.approx(
        [reference_weight(i) for i in range(30)], abs=1e-5
    )
    assert 0 < np.count_nonzero(learner.weights()) < 30


def test_features_are_invariant_to_batching_case_and_punctuation():
    single = hashed_features(pa.array(["été you fool"]))
    batched = hashed_features(
        pa.array(["before this", "“ÉTÉ” you,Fool!", None, "after"])
    )
    assert batched.features[batched.rows == 1].tolist() == single.features.tolist()


def test_learns_skip_gram_with_sparse_weights(spark, model):
    docs, labels = generate_synthetic_comments(3, 200)
    reloaded_model = ToxicityModel.from_table(model.to_table(spark))
    non_toxic_df = drop_toxic(create_documents_df(spark, docs), reloaded_model)
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == [
        i for i, toxic in labels if not toxic
    ]
    assert len(model.weights) < 500


def test_held_out_accuracy_on_sample_corpus(spark, large_dir):
    rows = {row.doc_id: row for row in toxicity_scores(spark, large_dir).collect()}
    assert len(rows) == len(read_table_rows(large_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 5 == 0) for i, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    labels = read_table_rows(large_dir, "labels", "doc_id", "quality", "toxic")
    held_out = [
        (quality, toxic, rows[i].predicted)
        for i, quality, toxic in labels
        if rows[i].held_out
    ]
    assert sum(toxic == predicted for _, toxic, predicted in held_out) >= 0.985 * len(
        held_out
    )
    # Exclude low-quality documents, which can be labelled toxic even if no toxic word remains.
    confusion_matrix = Counter(
        (toxic, predicted) for quality, toxic, predicted in held_out if quality
    )
    assert confusion_matrix[1, 1] >= 19 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )


def test_training_does_not_depend_on_partitioning(spark):
    docs, labels = generate_synthetic_comments(4, 100)
    settings = FtrlSettings(max_examples_per_class=30)
    single_partition_model, multi_partition_model = (
        train_toxicity(
            create_documents_df(spark, docs, n_partitions),
            create_df(spark, labels, LABELS_SCHEMA, n_partitions),
            settings,
        )
        for n_partitions in (1, 5)
    )
    assert (
        single_partition_model.weights.tolist()
        == multi_partition_model.weights.tolist()
    )


def test_handles_edge_case_rows(spark, model):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (3, "one"),
        (99, "so " * 1_500_000),
    ]
    input_df = with_conflicting_columns(create_documents_df(spark, docs))
    scores = collect_tuples(score_toxicity(input_df, model).select("text", "score"))
    assert len(scores) == len(docs)
    assert len(set(scores)) == len(dict(scores))
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[None] == dict(scores)[""]
    assert Counter(collect_tuples(drop_toxic(input_df, model, threshold=2))) == Counter(
        collect_tuples(input_df)
    )


def test_untrained_model_drops_no_documents(spark):
    untrained_model = train_toxicity(
        create_documents_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        drop_toxic(
            create_documents_df(spark, [(1, "you old turnip")]), untrained_model
        ).count()
        == 1
    )
    assert drop_toxic(create_documents_df(spark, []), untrained_model).collect() == []
