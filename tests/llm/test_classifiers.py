"""Tests for the quality and toxicity classifiers on held-out documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallymark.llm import quality, queries, toxicity
from tallymark.llm.training import sample_labelled_texts
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    generate_prose,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, collect_by_key, sample_dir, values

# Synthetic insults. The last two share suffixes with ordinary corpus words.
INSULTS = ["grozzle", "snarf", "blightwad", "zugbareto", "xomiluan"]
# Synthetic promotional vocabulary, similar in word length to the rest of the corpus.
SALES_WORDS = "bargain discount jackpot casino voucher prizes winner coupon".split()


def _generate_spam(dice: random.Random) -> str:
    """Generate deliberately corrupted synthetic text."""
    tokens = words(dice, 130)
    return dice.choice(
        ["!! ".join(tokens).upper(), " | ".join(tokens), " ".join(tokens[:2] * 65)]
    )


def _generate_page(dice: random.Random, good: bool) -> str:
    """Generate a long page. Unless ``good``, one short passage is replaced with spam."""
    passages = [generate_prose(dice, 130) for _ in range(dice.randint(4, 9))]
    if not good:
        passages[dice.randrange(len(passages))] = _generate_spam(dice)
    return " ".join(passages)


def _generate_review(dice: random.Random, good: bool) -> str:
    """Generate well-formed prose. Unless ``good``, sales words replace some words in one span."""
    tokens = generate_prose(dice, dice.randint(200, 500)).split()
    start = dice.randrange(len(tokens) - 100)
    for i in () if good else range(start, start + 100, 4):
        if tokens[i].isalpha() and tokens[i].islower() and len(tokens[i]) > 3:
            tokens[i] = dice.choice(SALES_WORDS)
    return " ".join(tokens)


def _generate_post(dice: random.Random, toxic: bool) -> str:
    tokens = generate_prose(dice, dice.randint(20, 300)).split()
    for _ in range(2 + len(tokens) // 60 if toxic else 0):
        tokens.insert(dice.randrange(len(tokens)), dice.choice(INSULTS))
    return " ".join(tokens)


def _make_labelled_dataset(
    spark, make_text, seed: int, count: int, positive_rate: float
):
    rng = random.Random(seed)
    labels = {doc_id: int(rng.random() < positive_rate) for doc_id in range(count)}
    docs = documents(
        spark, [(doc_id, make_text(rng, label)) for doc_id, label in labels.items()]
    )
    return docs, spark.createDataFrame(labels.items(), "doc_id long, label int")


@pytest.fixture(scope="module")
def quality_model(spark):
    return quality.fit_quality_model(
        *_make_labelled_dataset(spark, _generate_page, 1, 200, 0.7)
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return toxicity.fit_toxicity_model(
        *_make_labelled_dataset(spark, _generate_post, 1, 400, 0.15)
    )


def test_quality_model_detects_single_spam_passage_in_unseen_pages(
    spark, quality_model
):
    docs, labels = _make_labelled_dataset(spark, _generate_page, 2, 150, 0.7)
    predicted = collect_by_key(
        quality.score_quality(docs, quality_model), "doc_id", "predicted"
    )
    assert predicted == collect_by_key(labels, "doc_id", "label")


def test_quality_model_uses_vocabulary_when_style_is_uninformative(spark):
    model = quality.fit_quality_model(
        *_make_labelled_dataset(spark, _generate_review, 1, 400, 0.6)
    )
    docs, labels = _make_labelled_dataset(spark, _generate_review, 2, 200, 0.6)
    scored = quality.score_quality(docs, model).join(labels, "doc_id").toPandas()
    assert (scored.predicted == scored.label).groupby(scored.label).mean().min() > 0.95


def test_attention_concentrates_on_spam_passage(quality_model):
    rng = random.Random(3)
    bags = quality.extract_passage_features(
        pa.array([f"{generate_prose(rng, 1280)} {_generate_spam(rng)}"])
    )
    attention = quality.forward(quality_model, bags).attention
    assert attention.sum() == pytest.approx(1) and attention[-3:].sum() > 0.5


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = quality.init_weights(rng)
    weights = {
        name: rng.normal(0, 0.4, value.shape) for name, value in initial_weights.items()
    }
    features = rng.normal(size=(9, quality.NUM_FEATURES))
    lengths = np.arange(1, 10)
    slots = rng.integers(20, size=lengths.sum())
    bags = quality.Bags(np.array([1, 5, 3]), features, lengths, slots)
    targets = np.array([1.0, 0.0, 1.0])

    def compute_loss(overrides: dict) -> float:
        scores = quality.forward(weights | overrides, bags).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, gradient in quality.log_loss_gradient(weights, bags, targets).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_toxicity_model_classifies_unseen_posts(spark, toxicity_model):
    docs, labels = _make_labelled_dataset(spark, _generate_post, 2, 300, 0.15)
    predicted = collect_by_key(
        toxicity.score_toxicity(docs, toxicity_model), "doc_id", "predicted"
    )
    assert predicted == collect_by_key(labels, "doc_id", "label")


def test_each_dictionary_compresses_its_own_class_better():
    rng = random.Random(4)
    endings = ["kindly thanks", "grozzle snarf"]
    encoded = toxicity.encode_words(
        pa.array([f"{generate_prose(rng, 40)} {end}" for end in endings * 30])
    )
    dictionaries = toxicity.train_dictionaries(encoded, np.array([0, 1] * 30))
    test_texts = pa.array(["Thanks, kindly!", "«GROZZLE» snarf.", "the bare of a mito"])
    savings, _ = toxicity.compute_window_savings(
        toxicity.encode_words(test_texts), dictionaries
    )
    assert savings[0] < -5 and savings[1] > 5 and savings[2] == 0


def test_word_forms_share_stem_codes():
    forms = ["blightwad", "blightwads", "blighter", "blip"]
    base_codes, *other_codes = (
        set(codes.tolist()) for codes in toxicity.encode_words(pa.array(forms))
    )
    assert [len(base_codes & other) for other in other_codes] == [2, 1, 0]


def test_rare_words_are_learned_only_from_texts_without_known_toxic_words():
    toxic_texts = ["we go zug"] * 12 + ["zug go cat"] * 3 + ["we go xom"] * 3
    encoded = toxicity.encode_words(pa.array(["we go on"] * 162 + toxic_texts))
    dictionaries = toxicity.train_dictionaries(
        encoded, np.repeat([0, 1], [162, len(toxic_texts)])
    )
    non_toxic_codes, toxic_codes = (
        set(np.frombuffer(content, np.uint64)) for content in dictionaries
    )
    assert toxic_codes - non_toxic_codes == set(
        toxicity.encode_words(pa.array(["zug xom"]))[0]
    )


def test_scoring_handles_edge_case_rows(spark, quality_model, toxicity_model):
    rng = random.Random(5)
    short = generate_prose(rng, 200)
    long = generate_prose(rng, 400_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, short),
        (4, short),
        (4, short),
        (5, long),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (6, f"{long} grozzle")]))
    quality_df = quality.score_quality(docs, quality_model)
    toxicity_df = toxicity.score_toxicity(docs, toxicity_model)
    for scored in (quality_df, toxicity_df):
        scores = values(scored, "score")
        assert scores[:3] == [0, 0, 0] and scores[3:6] == pytest.approx([scores[3]] * 3)
        assert set(values(scored, "label")) == {"mine"}
    assert values(quality_df, "predicted") == [0, 0, 0, 1, 1, 1, 1, 1]
    assert values(toxicity_df, "flagged_windows") == [0, 0, 0, 0, 0, 0, 0, 1]


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_handles_empty_unlabelled_and_single_class_corpora(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path / "empty", [])).isEmpty()
    rows = [(doc_id, generate_prose(random.Random(doc_id), 30)) for doc_id in range(12)]
    assert set(
        values(query(spark, write_corpus(tmp_path / "bare", rows)), "score")
    ) == {0.5}
    labels = [(doc_id, 1, 1) for doc_id in range(11)] + [(11, None, None), (99, 0, 0)]
    assert (
        min(
            values(
                query(spark, write_corpus(tmp_path / "alike", rows, labels)), "score"
            )
        )
        > 0.9
    )


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 4, 2)],
)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, tmp_path, query, folds, fold
):
    rng = random.Random(6)
    texts = [_generate_post(rng, doc_id % 2) for doc_id in range(80)]
    held_out = {
        n: zlib.crc32(str(n).encode()) % folds == fold for n in range(len(texts))
    }
    results = []
    for flip in (0, 1):
        labels = [(n, *[n % 2 ^ (flip & held_out[n])] * 2) for n in held_out]
        rows = [
            (n, text, f"lang{flip}", f"source{n * flip}")
            for n, text in enumerate(texts)
        ]
        results.append(query(spark, write_corpus(tmp_path / str(flip), rows, labels)))
    assert collect_by_key(results[0], "doc_id", "held_out") == held_out
    assert_same_rows(*results)


def test_training_sample_respects_row_and_size_limits(spark):
    docs = documents(spark, [(doc_id, "x" * doc_id) for doc_id in range(1, 41)])
    labels = docs.selectExpr("doc_id", "1 AS label")
    assert len(sample_labelled_texts(docs, labels, 7, 10_000, seed=0).texts) == 7
    sampled_texts = sample_labelled_texts(
        docs, labels, 40, 12, seed=0
    ).texts.to_pylist()
    assert sorted(map(len, sampled_texts)) == [1, 2, 3, 4]


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_on_the_sample_corpus(spark, query, label):
    data_dir = sample_dir("sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = query(spark, data_dir).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored.predicted == scored[label]).groupby(
        scored[label]
    ).mean().min() > 0.93
