import tracemalloc
from collections import Counter

import pytest

from askmill.llm.language import LanguageIdentifier
from askmill.llm.quality import TextClassifier
from askmill.llm.sampling import SampleSize, draw_sample
from askmill.llm.toxicity import ToxicityScorer
from tests.llm.corpus import documents, generate_prose

ROWS = [(i, generate_prose(i, 20), "rare" if i < 30 else "common") for i in range(600)]


def test_sample_is_bounded_balanced_and_weighted_by_class_frequency(spark):
    sample = draw_sample(documents(spark, ROWS), "lang", SampleSize(rows=50))
    assert len(sample.texts) == 50 and min(Counter(sample.classes).values()) >= 15
    assert sample.weights[sample.classes == 1].sum() / 50 == pytest.approx(0.05)


def test_oversized_text_is_skipped_not_truncated(spark):
    docs = documents(spark, [*ROWS, (0, generate_prose(0, 5000), "rare")])
    sample = draw_sample(docs, "lang", SampleSize(text_bytes=5000))
    assert 4000 < sum(map(len, sample.texts)) <= 5000
    assert set(sample.texts) <= {text for _, text, _ in ROWS}


def test_sample_ignores_ids_row_order_duplicates_and_nulls(spark):
    noisy = [(None, *row[1:]) for row in reversed(ROWS)] + ROWS[:1] * 300
    noisy += [(1, None, "rare"), (2, "", "rare"), (3, "no label", None)]
    clean_sample, noisy_sample = (
        draw_sample(documents(spark, rows), "lang", SampleSize(rows=50))
        for rows in (ROWS, noisy)
    )
    assert clean_sample.texts == noisy_sample.texts


def test_sample_is_empty_when_all_texts_exceed_byte_limit(spark):
    sample = draw_sample(documents(spark, ROWS), "lang", SampleSize(text_bytes=5))
    assert sample.texts == [] and sample.labels == []


@pytest.mark.parametrize(
    "fit",
    [
        lambda docs, _: LanguageIdentifier.fit(docs),
        TextClassifier.fit,
        ToxicityScorer.fit,
    ],
    ids=["language", "quality", "toxicity"],
)
def test_fit_driver_memory_does_not_scale_with_text_length(spark, fit):
    short_docs = documents(spark, ROWS[:60])
    labels = short_docs.selectExpr(
        "doc_id", "doc_id % 2 AS quality", "doc_id % 2 AS toxic"
    )

    def measure_peak_bytes(repeats):
        docs = short_docs.selectExpr(
            "doc_id", "lang", f"repeat(text || ' ', {repeats}) AS text"
        )
        tracemalloc.start()
        try:
            fit(docs, labels)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    # Warm up first so that import overhead is excluded from the measurements.
    fit(short_docs, labels)
    text_bytes = 500 * sum(len(text) for _, text, _ in ROWS[:60])
    assert measure_peak_bytes(500) - measure_peak_bytes(1) < text_bytes / 4
