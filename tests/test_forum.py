"""Test the Forum and School APIs on a small dataset. All people in it are fictional."""

import pytest
from pyspark.errors import SparkRuntimeException

from askmill import Forum, School
from askmill.operators.constraints import ConstraintError
from askmill.operators.finders import run_finder
from askmill.schema import STORED_TABLES
from tests.support import create_arrow_table, collect_sorted_rows

SEED_TABLES = {
    "users": [(1, "Mira", "Holt"), (2, "Jon", "Abara")],
    "questions": [
        (1, "tides", "why two a day?", 1),
        (2, "bread", "why does it rise?", 1),
        (3, "comets", "where are they from?", 2),
        (4, "maps", "which is fairest?", 2),
    ],
    "question_follows": [(1, 1, 2), (2, 1, 1), (3, 3, 1)],
    "replies": [(1, 3, None, 1, "Far out."), (2, 3, 1, 2, "Thanks.")],
    "question_likes": [(1, 3, 1)],
    "departments": [(1, "botany"), (2, "music")],
    "professors": [(1, "Ines", "Varga", 2), (2, "Teo", "Lind", 1)],
}
MIRA, JON = SEED_TABLES["users"]
TIDES, BREAD, COMETS, MAPS = SEED_TABLES["questions"]
ROOT, CHILD = SEED_TABLES["replies"]


@pytest.fixture
def tables(spark):
    def build_tables(**extra_rows):
        rows = {
            name: seed_rows + extra_rows.get(name, [])
            for name, seed_rows in SEED_TABLES.items()
        }
        return {
            name: spark.createDataFrame(create_arrow_table(name, rows[name]))
            for name in rows
        }

    return build_tables


@pytest.fixture
def forum(tables):
    return Forum(tables())


@pytest.mark.parametrize(
    ("finder", "arguments", "expected"),
    [
        ("user_by_id", [2], [JON]),
        ("user_by_id", [99], []),
        ("user_by_id", [None], []),
        ("user_by_name", ["Jon", "Abara"], [JON]),
        ("user_by_name", ["Jon", None], []),
        ("user_by_name", ["Jon", "' OR ''='"], []),
        ("question_by_id", [3], [COMETS]),
        ("question_by_title", ["comets"], [COMETS]),
        ("question_by_title", ["Comets"], []),
        ("question_by_title", ["%"], []),
        ("questions_by_user", [1], [TIDES, BREAD]),
        ("follow_by_id", [1], [(1, 1, 2)]),
        ("followers_for_question", [1], [MIRA, JON]),
        ("followers_for_question", [2], []),
        ("followed_questions_for_user", [1], [TIDES, COMETS]),
        ("reply_by_id", [1], [ROOT]),
        ("replies_by_user", [2], [CHILD]),
        ("replies_by_question", [3], [ROOT, CHILD]),
        ("like_by_id", [1], [(1, 3, 1)]),
        ("likers_for_question", [3], [MIRA]),
        ("liked_questions_for_user", [1], [COMETS]),
        ("liked_questions_for_user", [2], []),
        ("num_likes_for_question", [3], [(1,)]),
        ("num_likes_for_question", [99], [(0,)]),
    ],
)
def test_finder_returns_expected_rows(forum, finder, arguments, expected):
    assert collect_sorted_rows(getattr(forum, finder)(*arguments)) == expected


def test_finders_chain_with_relationship_methods(forum):
    author_df = forum.author_of(forum.question_of(forum.reply_by_id(2)))
    assert collect_sorted_rows(author_df) == [(3, *JON)]
    assert collect_sorted_rows(forum.followed_questions(author_df)) == [(2, *TIDES)]
    assert collect_sorted_rows(
        forum.followers_of(forum.question_by_title("tides"))
    ) == [(1, *MIRA), (1, *JON)]


def test_duplicate_title_resolves_to_lowest_id(tables):
    forum = Forum(
        tables(questions=[(9, "comets", "later", 1), (-9, "maps", "earlier", 1)])
    )
    assert collect_sorted_rows(forum.question_by_title("comets")) == [COMETS]
    assert forum.question_by_title("maps").first().id == -9


def test_duplicate_question_id_raises_only_when_queried(tables):
    forum = Forum(tables(questions=[(3, "twin", "", 1)]))
    assert collect_sorted_rows(forum.question_by_id(4)) == [MAPS]
    with pytest.raises(
        SparkRuntimeException, match="more than one row of questions has id 3"
    ):
        forum.question_by_id(3).count()


def test_run_finder_raises_when_call_log_queries_duplicate_question_id(spark, tables):
    def find_question(question_id):
        call = {"call_id": 1, "finder": "question_by_id", "question_id": question_id}
        calls_df = spark.createDataFrame(create_arrow_table("finder_calls", [call]))
        return run_finder(
            tables(questions=[(3, "twin", "", 1)]), "question_by_id", calls_df
        )

    assert collect_sorted_rows(find_question(4)) == [(1, *MAPS)]
    with pytest.raises(
        SparkRuntimeException, match="more than one row of questions has id 3"
    ):
        find_question(3).count()


def test_parent_lookup_preserves_unmatched_rows(tables):
    forum = Forum(tables(questions=[(5, "stray", "", 99)]))
    assert collect_sorted_rows(forum.author_of(forum.question_by_id(5))) == [
        (5, None, None, None)
    ]
    assert collect_sorted_rows(forum.parent_of(forum.replies)) == [
        (1, *[None] * 5),
        (2, *ROOT),
    ]
    assert collect_sorted_rows(forum.children_of(forum.replies)) == [(1, *CHILD)]


def test_likes_are_not_deduplicated(tables):
    forum = Forum(tables(question_likes=[(2, 3, 1)]))
    assert collect_sorted_rows(forum.likers_for_question(3)) == [MIRA, MIRA]
    assert collect_sorted_rows(forum.num_likes(forum.questions)) == [
        (1, 0),
        (2, 0),
        (3, 2),
        (4, 0),
    ]
    assert collect_sorted_rows(forum.average_karma(forum.user_by_id(2))) == [(2, 1.0)]


def test_karma_is_zero_without_likes_and_null_without_questions(tables):
    forum = Forum(tables(users=[(3, "Lurk", "Er")]))
    assert collect_sorted_rows(forum.average_karma(forum.users)) == [
        (1, 0.0),
        (2, 0.5),
        (3, None),
    ]


@pytest.mark.parametrize(
    ("n", "ids"),
    [
        (0, []),
        (1, [4]),
        (2, [4, 1]),
        (5000, [4, 1, 3]),
        (-1, [4, 1, 3]),
        (None, [4, 1, 3]),
    ],
)
def test_most_liked_is_sorted_and_excludes_unknown_or_unliked_questions(tables, n, ids):
    likes = [(2, 1, 2), (3, 4, 1), (4, 4, 1), (5, 99, 1), (6, 99, 1), (7, 99, 2)]
    ranked_rows = Forum(tables(question_likes=likes)).most_liked(n).collect()
    assert [(row.position, row.id) for row in ranked_rows] == list(
        enumerate(ids, start=1)
    )


def test_most_followed(forum):
    assert [tuple(row) for row in forum.most_followed(10).collect()] == [
        (1, *TIDES, 2),
        (2, *COMETS, 1),
    ]


def test_batch_save_matches_sequential_execution(spark, forum):
    calls = [
        (1, 3, "too", "early"),
        (2, None, "New", "x" * 300),
        (3, 1, "first", "try"),
        (4, 1, "Mira", "Stone"),
        (4, 1, "Mira", "Stone"),
        (5, 1, None, "nameless"),
        (6, None, "", ""),
        (7, 4, "Re", "Named"),
    ]
    outcomes_df, users_df = forum.save_users(
        spark.createDataFrame(create_arrow_table("user_saves", calls))
    )
    assert collect_sorted_rows(outcomes_df.select("seq", "status", "id")) == [
        (1, "no_match", 3),
        (2, "inserted", 3),
        (3, "updated", 1),
        (4, "updated", 1),
        (5, "rejected", 1),
        (6, "inserted", 4),
        (7, "updated", 4),
    ]
    assert collect_sorted_rows(users_df) == [
        (1, "Mira", "Stone"),
        JON,
        (3, "New", "x" * 300),
        (4, "Re", "Named"),
    ]


def create_records_df(spark, table, *rows):
    return spark.createDataFrame(rows, f"seq bigint, {STORED_TABLES[table].ddl}")


def test_professors_of_a_department(tables):
    school = School(tables())
    music_department_df = school.departments.where("name = 'music'")
    assert collect_sorted_rows(school.professors_of(music_department_df)) == [
        (2, 1, "Ines", "Varga", 2)
    ]


def test_new_ids_increment_from_max_id_in_call_order(spark, tables):
    school = School(tables(departments=[(10, "law")]))
    calls_df = create_records_df(spark, "departments", (9, None, "b"), (5, None, "a"))
    assert collect_sorted_rows(school.create_departments(calls_df)) == [
        (5, 11, "a"),
        (9, 12, "b"),
    ]


def test_id_overflow_raises(spark, tables):
    school = School(tables(departments=[(2**63 - 1, "last")]))
    with pytest.raises(
        SparkRuntimeException, match="departments has no 64-bit ids left"
    ):
        school.create_departments(
            create_records_df(spark, "departments", (1, None, "a"))
        ).collect()


@pytest.mark.parametrize(
    ("record", "status"),
    [((1, 0, "a"), "already_saved"), ((1, None, None), "missing_value")],
)
def test_create_rejects_invalid_records(spark, tables, record, status):
    with pytest.raises(ConstraintError, match=status):
        School(tables()).create_departments(
            create_records_df(spark, "departments", record)
        )


def test_department_foreign_key_check_is_opt_in(spark, tables):
    school = School(tables())
    calls_df = create_records_df(spark, "professors", (1, None, "Ola", "Berg", 99))
    assert collect_sorted_rows(school.create_professors(calls_df)) == [
        (1, 3, "Ola", "Berg", 99)
    ]
    with pytest.raises(ConstraintError, match="unknown departments"):
        school.create_professors(calls_df, check_departments=True)
