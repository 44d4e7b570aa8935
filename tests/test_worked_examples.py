"""Test jobs on a small dataset against hand-computed results. All personal names are fictional."""

import pytest

from askmill.jobs import JOBS
from tests.support import sort_rows, collect_sorted_rows, write_tables

LONG_TEXT = "é" * 256

TABLES = {
    "users": [(1, "Mira", "Holt"), (2, "Jon", "Abara"), (5, "Mira", "Holt")],
    "questions": [
        (1, "tides", "why?", 1),
        (2, "tides", "why?", 2),
        (3, "bread", "how?", 1),
    ],
    "question_follows": [(1, 1, 2), (2, 99, 2)],
    "replies": [
        (1, 1, None, 2, "Moon."),
        (2, 1, 1, 1, "Thanks."),
        (3, 3, 1, 2, "Misfiled."),
    ],
    # A valid like, a duplicate, a self-like, one by an unknown user and one of an unknown question.
    "question_likes": [(1, 1, 2), (2, 1, 2), (3, 1, 1), (4, 3, 99), (5, 99, 5)],
    "departments": [(1, "é" * 255), (2, LONG_TEXT)],
    "professors": [(1, "Ines", LONG_TEXT, 1), (2, "Teo", "Lind", 9)],
    "raw_records": [
        (1, None, "users", '{"fname": "Ada", "lname": "Oke"}'),
        *[(2, None, "users", '{"id": 8, "fname": "Bo", "lname": "Ek"}')] * 2,
        (3, None, "users", '{"id": 8, "fname": null}'),
        (4, None, "departments", '{"id": 2, "name": "art"}'),
        (5, None, "replies", '{"question_id": 1, "user_id": 1, "body": ""}'),
        (6, None, "users", '{"fname": "Cy", "lname": "Lo"}'),
        (7, None, "users", '{"fname": '),
    ],
    "user_saves": [
        (1, None, "Ada", "Oke"),
        (2, 2, "Jonas", "Abara"),
        (3, None, "Nameless", None),
        (4, 2, "Jo", "Abara"),
        (5, 1, "Mira", "Holt"),
        (6, 77, "No", "One"),
        (7, None, "Bo", "Ek"),
    ],
    "school_creates": [
        {"seq": 1, "target": "departments", "name": "art"},
        *[{"seq": 2, "target": "departments", "id": 1, "name": "art"}] * 2,
        {"seq": 3, "target": "professors", "id": 404},
    ],
    "import_rows": [
        {"seq": 1, "target": "question_likes", "first_name": "Mira", "title": "bread"},
        {"seq": 2, "target": "question_follows", "first_name": "Jon", "title": "tides"},
        {"seq": 3, "target": "users", "first_name": "Mira", "last_name": "New"},
    ],
    "finder_calls": [
        *[{"call_id": 1, "finder": "user_by_name", "fname": "Mira", "lname": "Holt"}]
        * 2,
        {"call_id": 2, "finder": "user_by_name", "fname": "MiraH", "lname": "olt"},
        {"call_id": 3, "finder": "likers_for_question", "question_id": 1},
        {"call_id": 4, "finder": "likers_for_question", "question_id": 3},
        {"call_id": 5, "finder": "num_likes_for_question", "question_id": 99},
        {"call_id": 6, "finder": "followed_questions_for_user", "user_id": 2},
        {"call_id": 7, "finder": "replies_by_user"},
        {"call_id": 8, "finder": "USER_BY_ID", "user_id": 1},
    ],
}

EXPECTED = {
    "check_not_null": [(3, "fname", "users"), (3, "lname", "users")],
    "check_primary_key": [("departments", 2, 1, 1, 4), ("users", 8, 0, 2, 2)],
    "check_referenced_parents": [
        ("departments", 1, 1),
        ("questions", 1, 6),
        ("questions", 3, 2),
        ("replies", 1, 2),
        ("users", 1, 4),
        ("users", 2, 7),
        ("users", 5, 1),
    ],
    "check_unsaved": [(2, "departments", 1), (3, "professors", 404)],
    "check_text_lengths": [
        ("departments", "name", 2, 256),
        ("professors", "last_name", 1, 256),
    ],
    "check_reply_questions": [(3, 3, 1, 1)],
    "check_import_names": [(1, "users", 1, 2), (2, "questions", 1, 2)],
    "first_match": [
        ("questions", 1, None, None, "tides", 2),
        ("questions", 3, None, None, "bread", 1),
        ("users", 1, "Mira", "Holt", None, 2),
        ("users", 2, "Jon", "Abara", None, 1),
    ],
    "answer_finder_calls": [
        (1, "user_by_name", 1),
        (2, "user_by_name", 0),
        (3, "likers_for_question", 3),
        (4, "likers_for_question", 0),
        (5, "num_likes_for_question", 1),
        (6, "followed_questions_for_user", 1),
        (7, "replies_by_user", 0),
        (8, "USER_BY_ID", None),
    ],
    "user_profile": [
        (1, "Mira", "Holt", 2, 1, 0, 1, 4, 2.0),
        (2, "Jon", "Abara", 1, 2, 1, 2, 0, 0.0),
        (5, "Mira", "Holt", 0, 0, 0, 0, 0, None),
    ],
    "assign_ids": [(1, "users", 9), (5, "replies", 4), (6, "users", 10)],
    "user_save_insert": [(1, 6, "Ada", "Oke"), (7, 7, "Bo", "Ek")],
    "user_save_update": [(2, "Jon", "Abara", "Jo", "Abara")],
    "karma_audit": [(1, 2, 4, 2.0, 1, 0.5), (2, 1, 0, 0.0, 0, 0.0)],
    "duplicate_questions": [(2, 1, 2)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("examples"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, folder, name):
    assert collect_sorted_rows(JOBS[name](spark, folder)) == sort_rows(EXPECTED[name])
