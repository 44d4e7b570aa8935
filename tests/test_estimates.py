"""Compare approximate aggregations with exact results."""

from collections import Counter, defaultdict

import pytest

from askmill.plans import estimates
from tests.support import read_rows, collect_sorted_rows, run_sql, get_job_sql


@pytest.fixture(params=["odd rows", "sf0.1"])
def folder(request, odd_folder, data_root):
    return odd_folder if request.param == "odd rows" else str(data_root / request.param)


def test_approx_reach_is_close_to_exact_distinct_user_count(spark, folder):
    authors = {row["id"]: row["user_id"] for row in read_rows(folder, "questions")}
    reached_users = defaultdict(set)
    for table in ("question_likes", "question_follows", "replies"):
        for row in read_rows(folder, table):
            reached_users[authors.get(row["question_id"])].add(
                row.get("user_id", row.get("follower_id"))
            )
    result = collect_sorted_rows(estimates.approx_author_reach(spark, folder))
    assert [row[:2] for row in result] == sorted(Counter(authors.values()).items())
    for author, _, reach in result:
        assert reach == pytest.approx(
            len(reached_users[author]), rel=0.05, abs=1 if reached_users[author] else 0
        )


def test_quantile_rank_error_is_at_most_half_a_percent(spark, folder):
    exact_rows = collect_sorted_rows(run_sql(get_job_sql("user_average_karma"), folder))
    karma = [value for _, value in exact_rows if value is not None]
    result = collect_sorted_rows(estimates.approx_karma_quantiles(spark, folder))
    assert [row[0] for row in result] == [10, 25, 50, 75, 90, 99]
    for percentile, estimate, num_authors in result:
        assert num_authors == len(karma) and estimate in karma
        assert sum(value < estimate for value in karma) <= (
            percentile + 0.5
        ) / 100 * len(karma)
        assert sum(value <= estimate for value in karma) >= (
            percentile - 0.5
        ) / 100 * len(karma)


def test_approx_most_liked_is_exact_despite_counter_collisions(spark, folder):
    like_counts = Counter(
        row["question_id"] for row in read_rows(folder, "question_likes")
    )
    total = like_counts.total()
    heavy_hitters = [
        (key, count, total) for key, count in like_counts.items() if count * 50 >= total
    ]
    result_df = estimates.approx_most_liked(spark, folder, one_in=50, counters=4)
    assert collect_sorted_rows(result_df) == sorted(heavy_hitters)
