from dataclasses import replace

import numpy as np
import pytest

from askmill.llm.fitting import Calibration
from askmill.llm.language import LanguageIdentifier
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

LANGUAGES = sorted(SYLLABLES)


def make_labelled_rows(ids):
    return [
        (i, generate_prose(i, 10 + i % 60, LANGUAGES[i % 3]), LANGUAGES[i % 3])
        for i in ids
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        *make_labelled_rows(range(240)),
        (None, None, "aa"),
        (1, "no language", None),
        (2, "123", "bb"),
    ]
    return LanguageIdentifier.fit(add_conflicting_columns(documents(spark, rows)))


def test_identifies_and_accepts_unseen_texts(spark, identifier):
    rows = make_labelled_rows(range(1000, 1150))
    predictions = collect_sorted_rows(identifier.identify(documents(spark, rows)))
    assert [row[1] for row in predictions] == [row[2] for row in rows]
    assert all(
        0.8 < score <= 1 and not rejected for _, _, score, rejected in predictions
    )


def test_rejects_unseen_scripts(spark, identifier):
    docs = documents(
        spark, [(1, "съешь же ещё этих мягких булок"), (2, "今日は晴れです")]
    )
    for _, language, _, rejected in collect_sorted_rows(identifier.identify(docs)):
        assert language in LANGUAGES and rejected


def test_rejects_evenly_mixed_languages(spark, identifier):
    rows = [
        (i, f"{generate_prose(1, 400 - i, 'aa')} {generate_prose(2, i, 'bb')}")
        for i in range(0, 401, 4)
    ]
    rejected_ids = [
        row[0]
        for row in collect_sorted_rows(identifier.identify(documents(spark, rows)))
        if row[3]
    ]
    assert rejected_ids and 60 < min(rejected_ids) and max(rejected_ids) < 340


def test_long_text_is_not_truncated(spark, identifier):
    docs = documents(
        spark,
        [(1, f"{generate_prose(1, 20_000, 'aa')} {generate_prose(2, 200_000, 'cc')}")],
    )
    assert identifier.identify(docs).first().lang_pred == "cc"


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = [(None, None), (1, ""), (2, " \n"), (3, "12 + 3 ™ ❤️"), (3, "12 + 3 ™ ❤️")]
    predictions = collect_sorted_rows(
        identifier.identify(add_conflicting_columns(documents(spark, rows)))
    )
    assert predictions == [(doc_id, "und", 0.0, True) for doc_id, _ in rows]


def test_filter_preserves_columns_and_duplicates_without_shuffle(spark, identifier):
    docs = add_conflicting_columns(
        documents(spark, [*make_labelled_rows([7, 7]), (8, None), (9, "?!")])
    )
    filtered_df = identifier.keep_identified(docs)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.where("doc_id = 7")
    )


def test_tie_resolves_to_first_language_and_is_rejected(spark, identifier):
    uniform = Calibration(scale=0.0, half_trust=1.0, shifts=np.zeros(3))
    uniform_identifier = replace(
        identifier, model=replace(identifier.model, calibration=uniform)
    )
    assert collect_sorted_rows(
        uniform_identifier.identify(documents(spark, [(3, "zür")]))
    ) == [(3, "aa", 1 / 3, True)]


def test_empty_training_set_rejects_only_texts_without_letters(spark):
    untrained = LanguageIdentifier.fit(documents(spark, []))
    assert collect_sorted_rows(untrained.identify(documents(spark, []))) == []
    predictions = collect_sorted_rows(
        untrained.identify(documents(spark, [(1, "kalo"), (2, "12")]))
    )
    assert predictions == [(1, "und", 0.0, False), (2, "und", 0.0, True)]
