import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from askmill.llm.quality import TextClassifier, filter_by_quality, score_quality
from askmill.llm.urls import extract_host, extract_section
from tests.llm.corpus import documents, generate_prose, add_conflicting_columns, words
from tests.support import create_bigint_df, collect_sorted_rows


def generate_spam(seed, word_count=40):
    """Generate one of three kinds of synthetic spam, selected by the seed."""
    tokens = words(seed, word_count)
    return [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        f"{tokens[0]} " * word_count,
    ][seed % 3]


class StubClassifier:
    """Classifier stub that parses each text as a float and returns it as the evidence score."""

    base_rate = 0.5

    def evidence(self, texts):
        return pc.cast(texts, pa.float64())


def collect_scores(spark, rows):
    docs = documents(
        spark, [(i, str(evidence), path, host) for i, evidence, host, path in rows]
    )
    result = score_quality(docs, StubClassifier(), "source", "lang")
    return {row.doc_id: row for row in result.where("doc_id > 0").collect()}


@pytest.fixture(scope="module")
def classifier(spark):
    docs = documents(
        spark,
        [
            (i, generate_prose(i, 20 + i) if i % 4 else generate_spam(i))
            for i in range(200)
        ],
    )
    label_rows = [(i, int(i % 4 > 0)) for i in range(200)] + [
        (None, 0),
        (1, None),
        (1, 1),
    ]
    labels = create_bigint_df(spark, label_rows, "doc_id", "quality")
    return TextClassifier.fit(
        add_conflicting_columns(docs), add_conflicting_columns(labels)
    )


def test_rejects_unseen_spam_and_keeps_prose_at_any_length(spark, classifier):
    rows = [
        (i, generate_prose(i, i % 200 + 1) if i % 2 else generate_spam(i), "p", "h")
        for i in range(1000, 1100)
    ]
    rows += [
        (1, generate_prose(1, 200_000)),
        (2, f"{generate_prose(2, 5000)} {generate_spam(4, 200_000)}"),
    ]
    result = score_quality(documents(spark, rows), classifier, "source", "lang")
    assert all(row.keep == (row.doc_id % 2 == 1) for row in result.collect())


def test_site_priors_resolve_ambiguous_texts_with_shrinkage_for_sparse_sites(
    spark, as_if_large
):
    rows = [(0, 9, f"good{i % 4}", "a") for i in range(200)]
    rows += [(0, -9, f"bad{i % 4}", "a") for i in range(200)]
    rows += [(0, 9, "mixed", "articles"), (0, -9, "mixed", "tags")] * 40 + [
        (0, -9, "tiny", "a")
    ]
    rows += [
        (1, 0, "good0", "a"),
        (2, 0, "bad0", "a"),
        (3, 0, "tiny", "a"),
        (4, 0, "new", "a"),
    ]
    rows += [
        (5, 0, "mixed", "articles"),
        (6, 0, "mixed", "tags"),
        (7, 0, "bad1", "new"),
    ]
    scores = collect_scores(spark, [*rows, (8, 9, "bad2", "a")])
    assert scores[2].score < scores[3].score < scores[4].score < scores[1].score
    assert scores[4].score == pytest.approx(0.5, abs=0.01)
    assert scores[5].score > 0.9 > 0.1 > scores[6].score
    assert scores[5].host_prior == pytest.approx(0.5, abs=0.01)
    assert scores[7].score == pytest.approx(scores[7].host_prior) and not scores[7].keep
    assert scores[8].keep


@pytest.mark.parametrize("strength", [5, 40])
def test_shrinkage_adapts_to_between_host_variance(spark, strength):
    rng = np.random.default_rng(strength)
    host_rates = rng.beta(strength / 2, strength / 2, 300)
    labels = rng.random((300, 50)) < host_rates[:, None]
    rows = [
        (0, 30 if label else -30, str(host), "")
        for (host, _), label in np.ndenumerate(labels)
    ]
    scores = collect_scores(
        spark, [*rows, *[(0, 30, "probe", "")] * 10, (1, 0, "probe", "")]
    )
    assert scores[1].host_prior == pytest.approx(
        (10 + strength / 2) / (10 + strength), abs=0.03
    )


def test_keeps_document_with_score_at_threshold(spark):
    assert collect_scores(spark, [(1, 0, "h", "p")])[1][-2:] == (0.5, True)


def test_scoring_and_filtering_agree_on_edge_case_rows(spark, classifier):
    rows = [
        (None, generate_prose(1, 50)),
        (1, None, "p", "h"),
        (2, " "),
        (3, generate_spam(3), None, "h"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows + [(4, generate_prose(4, 50), "p", None)] * 2)
    )
    scored_rows = collect_sorted_rows(score_quality(docs, classifier, "source", "lang"))
    assert [row[0] for row in scored_rows if row[-1]] == [None, 4, 4]
    assert [row[-2] for row in scored_rows if row[0] in (1, 2)] == [0.0, 0.0]
    filtered_df = filter_by_quality(docs, classifier, "source", "lang")
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.where("doc_id IS NULL OR doc_id = 4")
    )


def test_untrained_classifier_keeps_all_texts_with_words(spark):
    docs = documents(spark, [(1, generate_spam(1)), (2, None)])
    untrained = TextClassifier.fit(
        docs, create_bigint_df(spark, [(1, None)], "doc_id", "quality")
    )
    assert [
        row[0]
        for row in collect_sorted_rows(
            filter_by_quality(docs, untrained, "source", "lang")
        )
    ] == [1]
    assert (
        collect_sorted_rows(score_quality(docs.limit(0), untrained, "source", "lang"))
        == []
    )


def test_extracts_host_and_section_from_urls(spark):
    cases = {
        "https://me@Blog.Example.org:8080/news/2024/x?a=/b/": (
            "blog.example.org",
            "news",
        ),
        "http://example.org/page.html": ("example.org", ""),
        "//[::1]:80/a/": ("[::1]", "a"),
        "no url": ("", ""),
        None: ("", ""),
    }
    result = documents(spark, enumerate(cases)).select(
        "doc_id", extract_host("text"), extract_section("text")
    )
    assert [row[1:] for row in collect_sorted_rows(result)] == list(cases.values())
