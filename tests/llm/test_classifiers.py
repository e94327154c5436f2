import random

import pytest
import zstandard

from newsloom.llm.compression import sample_training_data
from newsloom.llm.quality import QualityClassifier
from newsloom.llm.toxicity import ToxicityClassifier
from tests.llm.corpus import DOCS_SCHEMA, generate_text
from tests.support import make_frame

LABELS_SCHEMA = "doc_id bigint, label int"
# Synthetic insults, used only in tests.
INSULTS = ["gronk", "zib", "muckwit", "dullard"]


def make_low_quality_text(seed):
    """Generate deliberately corrupted synthetic text."""
    words = generate_text(seed, 40 + seed % 200).split()
    variants = [
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
    ]
    return variants[seed % 3]


def make_toxic_text(seed, n_words=150):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for pos in rng.sample(range(n_words), 4):
        words[pos] = rng.choice(INSULTS)
    return " ".join(words)


def make_labelled_data(spark, make_text):
    docs = [(n, make_text(n, n % 4 == 0)) for n in range(600)] + [
        (None, "x"),
        (700, None),
        (1, ""),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (None, 1),
        (2, None),
        (3, 0),
        (999, 1),
    ]
    return make_frame(spark, DOCS_SCHEMA, docs), make_frame(
        spark, LABELS_SCHEMA, labels
    )


def score_texts(frame, model, texts):
    return [
        row.score
        for row in sorted(
            model.score(frame(DOCS_SCHEMA, list(enumerate(texts)))).collect()
        )
    ]


@pytest.fixture(scope="module")
def quality(spark):
    return QualityClassifier.fit(
        *make_labelled_data(
            spark,
            lambda n, is_good: (
                generate_text(n, n) if is_good else make_low_quality_text(n)
            ),
        )
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    docs, labels = make_labelled_data(
        spark,
        lambda n, is_toxic: make_toxic_text(n) if is_toxic else generate_text(n, 150),
    )
    return ToxicityClassifier.fit(docs, labels)


def test_quality_classifies_unseen_texts(frame, quality):
    good_texts = [
        generate_text(seed, 60 + seed % 300) for seed in range(1000, 1100)
    ] + [generate_text(1, 100_000)]
    assert min(score_texts(frame, quality, good_texts)) > 0.5
    assert (
        max(
            score_texts(
                frame,
                quality,
                [make_low_quality_text(seed) for seed in range(1000, 1100)],
            )
        )
        < 0.3
    )
    assert quality.weights[1] > 0


def test_quality_scores_full_text_and_rejects_empty_text(frame, quality):
    text_with_bad_suffix = generate_text(5, 500) + " ".join(
        make_low_quality_text(seed) for seed in range(0, 900, 3)
    )
    assert score_texts(frame, quality, [text_with_bad_suffix])[0] < 0.3
    assert score_texts(frame, quality, [None, ""]) == [0, 0]
    docs = [
        (1, generate_text(7, 200)),
        (1, generate_text(7, 200)),
        (2, None),
        (None, make_low_quality_text(3)),
    ]
    assert (
        list(map(tuple, quality.keep_good(frame(DOCS_SCHEMA, docs)).collect()))
        == docs[:2]
    )


def test_quality_dictionaries_train_on_all_chunks_unless_capped(frame, monkeypatch):
    def train_spy(size, samples, **kwargs):
        chunk_counts.append(len(samples))
        return original_train(size, samples, **kwargs)

    chunk_counts = []
    original_train = zstandard.train_dictionary
    monkeypatch.setattr(zstandard, "train_dictionary", train_spy)
    # Synthetic texts with 500 distinct chunks each.
    docs = frame(
        DOCS_SCHEMA,
        [(n, random.Random(n).randbytes(500 * 256).hex()) for n in range(30)],
    )
    labels = frame(LABELS_SCHEMA, [(n, 1) for n in range(30)])
    n_training_docs = (
        sample_training_data(docs, labels, 30).filter("NOT calibrates").count()
    )
    QualityClassifier.fit(docs, labels)
    assert chunk_counts.pop() == 500 * n_training_docs > 5000
    QualityClassifier.fit(docs, labels, max_pieces_per_label=100)
    assert chunk_counts == [100]


def test_toxicity_classifies_unseen_texts(frame, toxicity):
    assert (
        min(
            score_texts(
                frame, toxicity, [make_toxic_text(seed) for seed in range(1000, 1100)]
            )
        )
        > 0.5
    )
    assert (
        max(
            score_texts(
                frame,
                toxicity,
                [generate_text(seed, seed) for seed in range(1000, 1100)],
            )
        )
        < 0.5
    )


def test_classifier_save_load_round_trip(quality, toxicity, tmp_path):
    for model in (quality, toxicity):
        model.save(tmp_path / "models" / "latest.json")
        assert type(model).load(tmp_path / "models" / "latest.json") == model


def test_toxic_near_duplicates_do_not_bias_benign_words(spark, frame):
    benign_text = " ".join(f"rare{i}" for i in range(100))

    def make_text(n, is_toxic):
        near_duplicate = f"{make_toxic_text(0)} {benign_text} copy{n}"
        return (
            (near_duplicate if n % 8 else make_toxic_text(n))
            if is_toxic
            else generate_text(n, 150)
        )

    model = ToxicityClassifier.fit(*make_labelled_data(spark, make_text))
    benign_score, toxic_score = score_texts(
        frame, model, [benign_text, make_toxic_text(999)]
    )
    assert benign_score < 0.5 < toxic_score


def test_detects_toxic_passage_in_long_text(frame, toxicity):
    long_text = generate_text(1, 100_000)
    texts = [f"{long_text} {make_toxic_text(2).upper()}", long_text, "", None]
    toxic_score, benign_score, *empty_scores = score_texts(frame, toxicity, texts)
    assert toxic_score > 0.5 > max(benign_score, *empty_scores)


@pytest.mark.parametrize(
    ("label", "good", "toxic"),
    [(None, (0.5, 0.5), 0), (0, (0, 0.1), 0), (1, (0.9, 1), 1)],
)
def test_handles_null_or_single_class_labels(frame, label, good, toxic):
    docs = frame(DOCS_SCHEMA, [(n, generate_text(n, 50)) for n in range(30)])
    labels = frame(LABELS_SCHEMA, [(n, label) for n in range(30)])
    (score,) = score_texts(
        frame, QualityClassifier.fit(docs, labels), [generate_text(99, 50)]
    )
    assert good[0] <= score <= good[1]
    assert score_texts(
        frame, ToxicityClassifier.fit(docs, labels), [generate_text(99, 50)]
    ) == [toxic]


def test_training_sample_is_capped_and_reweighted(frame):
    docs = frame(DOCS_SCHEMA, [(n, "text") for n in range(1000)])
    labels = frame(LABELS_SCHEMA, [(n, int(n < 10)) for n in range(2000)])
    sample_counts = (
        sample_training_data(docs, labels, 50).groupBy("label", "weight").count()
    )
    assert sorted(map(tuple, sample_counts.collect())) == [
        (0, 990 / 50, 50),
        (1, 1, 10),
    ]
