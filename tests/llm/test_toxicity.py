import random

import pytest

from askmill.llm.toxicity import ToxicityScorer
from tests.llm.corpus import documents, generate_prose, add_conflicting_columns, words
from tests.support import create_bigint_df, collect_sorted_rows

# Synthetic insults, and misspellings of them that are absent from the training data.
INSULTS = ["grobnitz", "fluxbrain", "dratchet"]
MISSPELT = ["grobnitzz", "fluxbrainn", "ddratchet", "GROBNITS", "dratchets!!"]


def generate_toxic_text(seed, insults, word_count=60):
    rng = random.Random(seed)
    tokens = words(seed, word_count)
    for position in rng.sample(range(word_count), word_count // 15):
        tokens[position] = rng.choice(insults)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def scorer(spark):
    rows = [
        (i, generate_prose(i, 60) if i % 6 else generate_toxic_text(i, INSULTS))
        for i in range(300)
    ]
    label_rows = [(i, int(i % 6 == 0)) for i in range(300)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (999, 1),
    ]
    docs = documents(spark, [*rows, (None, None)])
    labels = create_bigint_df(spark, label_rows, "doc_id", "toxic")
    return ToxicityScorer.fit(
        add_conflicting_columns(docs), add_conflicting_columns(labels)
    )


def collect_predictions(spark, scorer, texts):
    return [
        row[2]
        for row in collect_sorted_rows(scorer.score(documents(spark, enumerate(texts))))
    ]


def test_classifies_unseen_texts(spark, scorer):
    texts = [
        generate_toxic_text(i, INSULTS) if i % 2 else generate_prose(i, 3 + i % 90)
        for i in range(1000, 1100)
    ]
    assert collect_predictions(spark, scorer, texts) == [0, 1] * 50


def test_detects_unseen_misspellings(spark, scorer):
    texts = [generate_toxic_text(2000, [spelling]) for spelling in MISSPELT]
    assert collect_predictions(spark, scorer, texts) == [1] * len(texts)


def test_learns_rare_stems_alongside_common_insults(spark):
    # Synthetic stems that resemble the non-toxic vocabulary, each used with many suffixes.
    stems = ["kalus", "mirap", "sutew", "ponih", "wahom", "netik"]

    def generate_rare_stem_text(seed):
        stem = stems[seed % len(stems)]
        return f"{generate_prose(seed, 150)} {' '.join(stem + suffix for suffix in words(-seed, 3))}"

    toxic_texts = [generate_toxic_text(i, INSULTS) for i in range(60)] + [
        generate_rare_stem_text(i) for i in range(60, 90)
    ]
    texts = toxic_texts + [generate_prose(i, 150) for i in range(90, 700)]
    labels = create_bigint_df(
        spark, [(i, int(i < 90)) for i in range(700)], "doc_id", "toxic"
    )
    scorer = ToxicityScorer.fit(documents(spark, enumerate(texts)), labels)
    assert (
        sum(
            collect_predictions(
                spark, scorer, [generate_rare_stem_text(i) for i in range(1000, 1100)]
            )
        )
        >= 95
    )
    assert (
        sum(
            collect_predictions(
                spark, scorer, [generate_prose(i, 150) for i in range(2000, 2100)]
            )
        )
        == 0
    )


def test_detects_sparse_insults_at_any_text_length(spark):
    def generate_text(seed, is_toxic):
        rng = random.Random(seed)
        insults = rng.choices(INSULTS, k=3 if is_toxic else int(rng.random() < 0.03))
        return " ".join(
            [generate_prose(seed, rng.choice([8, 30, 100, 300, 1500])), *insults]
        )

    # A single insult is not labelled toxic, even though it is a larger fraction of a short text.
    labels = create_bigint_df(
        spark, [(i, int(i % 5 == 0)) for i in range(800)], "doc_id", "toxic"
    )
    docs = documents(spark, [(i, generate_text(i, i % 5 == 0)) for i in range(800)])
    unseen_texts = [generate_text(i, i < 1100) for i in range(1000, 1300)]
    predictions = collect_predictions(
        spark, ToxicityScorer.fit(docs, labels), unseen_texts
    )
    assert sum(predictions[:100]) >= 97 and sum(predictions[100:]) <= 2


def test_detects_insults_at_end_of_long_text(spark, scorer):
    clean_text = generate_prose(1, 200_000)
    assert collect_predictions(
        spark, scorer, [clean_text, f"{clean_text} {' '.join(INSULTS * 5000)}"]
    ) == [0, 1]


def test_texts_without_letters_score_zero(spark, scorer):
    rows = [(None, None), (1, ""), (2, "404"), (2, "404")]
    docs = add_conflicting_columns(documents(spark, rows))
    assert collect_sorted_rows(scorer.score(docs)) == [
        (doc_id, 0.0, 0) for doc_id, _ in rows
    ]


def test_score_at_threshold_is_toxic(spark, scorer):
    docs = documents(spark, [(1, generate_prose(1, 30))])
    assert scorer.score(docs, scorer.score(docs).first().score).first().predicted == 1


def test_predicts_non_toxic_without_positive_training_examples(spark):
    docs = documents(spark, [(1, "kalo")])
    labels = create_bigint_df(spark, [(1, 0)], "doc_id", "toxic")
    assert collect_sorted_rows(ToxicityScorer.fit(docs, labels).score(docs)) == [
        (1, 0.0, 0)
    ]
    assert (
        collect_sorted_rows(
            ToxicityScorer.fit(docs.limit(0), labels.limit(0)).score(docs.limit(0))
        )
        == []
    )
