"""The question-and-answer forum: users, questions, threaded replies, follows and likes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.functions.numbers import zero_if_null, ratio
from askmill.operators import writes
from askmill.operators.associations import join_through, join_to_many, join_to_one
from askmill.operators.counts import count_by, with_counts
from askmill.operators.finders import find
from askmill.operators.frames import overlay
from askmill.operators.joins import select_ids_as, lookup, filter_by_existing_parent
from askmill.operators.ranking import sort_by_position, top_n
from askmill.operators.sizes import fits_broadcast, materialize_for_size_estimate
from askmill.sources.dataset import Tables
from askmill.sources.warehouse import open_tables


@dataclass(frozen=True)
class Forum:
    """Query API for the five forum tables. Queries return DataFrames, so they can be composed.

    Lookups take scalar values and return an empty DataFrame when nothing matches. The other
    methods process a DataFrame of records in bulk. Duplicate likes and follows count separately.
    """

    tables: Tables

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Forum:
        return cls(open_tables(spark, path))

    @property
    def users(self) -> DataFrame:
        return self.tables["users"]

    @property
    def questions(self) -> DataFrame:
        return self.tables["questions"]

    @property
    def follows(self) -> DataFrame:
        return self.tables["question_follows"]

    @property
    def replies(self) -> DataFrame:
        return self.tables["replies"]

    @property
    def likes(self) -> DataFrame:
        return self.tables["question_likes"]

    # Lookups

    def user_by_id(self, user_id: int | None) -> DataFrame:
        return find(self.tables, "user_by_id", user_id)

    def user_by_name(self, fname: str | None, lname: str | None) -> DataFrame:
        """Return the user with this exact first and last name, breaking ties by lowest id."""
        return find(self.tables, "user_by_name", fname, lname)

    def question_by_id(self, question_id: int | None) -> DataFrame:
        """Return the question with this id. Evaluating the result fails if the id is duplicated."""
        return find(self.tables, "question_by_id", question_id)

    def question_by_title(self, title: str | None) -> DataFrame:
        """Return the question with this exact title, breaking ties by lowest id."""
        return find(self.tables, "question_by_title", title)

    def questions_by_user(self, user_id: int | None) -> DataFrame:
        return find(self.tables, "questions_by_user", user_id)

    def follow_by_id(self, follow_id: int | None) -> DataFrame:
        return find(self.tables, "follow_by_id", follow_id)

    def followers_for_question(self, question_id: int | None) -> DataFrame:
        return find(self.tables, "followers_for_question", question_id)

    def followed_questions_for_user(self, user_id: int | None) -> DataFrame:
        return find(self.tables, "followed_questions_for_user", user_id)

    def reply_by_id(self, reply_id: int | None) -> DataFrame:
        return find(self.tables, "reply_by_id", reply_id)

    def replies_by_user(self, user_id: int | None) -> DataFrame:
        return find(self.tables, "replies_by_user", user_id)

    def replies_by_question(self, question_id: int | None) -> DataFrame:
        """Return all replies to the question, including nested replies, as a flat list."""
        return find(self.tables, "replies_by_question", question_id)

    def like_by_id(self, like_id: int | None) -> DataFrame:
        return find(self.tables, "like_by_id", like_id)

    def likers_for_question(self, question_id: int | None) -> DataFrame:
        return find(self.tables, "likers_for_question", question_id)

    def liked_questions_for_user(self, user_id: int | None) -> DataFrame:
        """Return the questions the user liked. Their ``user_id`` is the author, not the liker."""
        return find(self.tables, "liked_questions_for_user", user_id)

    def num_likes_for_question(self, question_id: int | None) -> DataFrame:
        """Return one row with ``num_likes``, which is 0 for an unknown or unliked question."""
        return find(self.tables, "num_likes_for_question", question_id)

    # Relationships: each returns ``source_id`` (the input record's id) and the related record's columns

    def authored_questions(self, users: DataFrame) -> DataFrame:
        return join_to_many(users, self.questions, "user_id")

    def authored_replies(self, users: DataFrame) -> DataFrame:
        return join_to_many(users, self.replies, "user_id")

    def followed_questions(self, users: DataFrame) -> DataFrame:
        return join_through(
            users, self.follows, "follower_id", "question_id", self.questions
        )

    def liked_questions(self, users: DataFrame) -> DataFrame:
        return join_through(users, self.likes, "user_id", "question_id", self.questions)

    def author_of(self, posts: DataFrame) -> DataFrame:
        """Return the author of each question or reply, with nulls if the user is not found."""
        return join_to_one(posts, "user_id", self.users)

    def replies_to(self, questions: DataFrame) -> DataFrame:
        return join_to_many(questions, self.replies, "question_id")

    def followers_of(self, questions: DataFrame) -> DataFrame:
        return join_through(
            questions, self.follows, "question_id", "follower_id", self.users
        )

    def likers_of(self, questions: DataFrame) -> DataFrame:
        return join_through(questions, self.likes, "question_id", "user_id", self.users)

    def question_of(self, replies: DataFrame) -> DataFrame:
        """Return the question for each reply, with nulls if the question is not found."""
        return join_to_one(replies, "question_id", self.questions)

    def parent_of(self, replies: DataFrame) -> DataFrame:
        """Return the parent of each reply, with nulls for root or orphaned replies."""
        return join_to_one(replies, "reply_id", self.replies)

    def children_of(self, replies: DataFrame) -> DataFrame:
        """Return the direct children of each reply."""
        return join_to_many(replies, self.replies, "reply_id")

    # Engagement

    def like_counts(self) -> DataFrame:
        """Return ``num_likes`` per liked ``question_id``, including orphaned likes."""
        return count_by(self.likes, "question_id", "num_likes")

    def follow_counts(self) -> DataFrame:
        """Return ``num_followers`` per followed ``question_id``, including orphaned follows."""
        return count_by(self.follows, "question_id", "num_followers")

    def liked_pairs(self) -> DataFrame:
        """Return distinct (user, question) pairs with ``first_like_id``, ignoring orphaned likes."""
        likes = filter_by_existing_parent(self.likes, "question_id", self.questions)
        # Join to users last so that each user's likes are already co-located for the groupBy.
        likes = filter_by_existing_parent(
            likes, "user_id", self.users, skew_of=self.likes
        )
        return likes.groupBy("user_id", "question_id").agg(
            F.min("id").alias("first_like_id")
        )

    def unanswered(self) -> DataFrame:
        """Return questions with no replies from other users, along with ``num_own_replies``."""
        # All replies are the author's if and only if the min and max user ids both match the author.
        reply_stats = self.replies.groupBy(F.col("question_id").alias("id")).agg(
            F.count("*").alias("replies"),
            F.min("user_id").alias("low"),
            F.max("user_id").alias("high"),
        )
        only_author_replied = (F.col("low") == F.col("user_id")) & (
            F.col("high") == F.col("user_id")
        )
        questions = self.questions
        return (
            questions.join(reply_stats, "id", "left")
            .where(F.col("replies").isNull() | only_author_replied)
            .select(
                *questions.columns, zero_if_null("replies").alias("num_own_replies")
            )
        )

    def num_likes(self, questions: DataFrame) -> DataFrame:
        """Return ``question_id`` and ``num_likes`` for each question, including zero counts."""
        return with_counts(
            select_ids_as(questions, "question_id"), "question_id", self.like_counts()
        )

    def author_totals(self) -> DataFrame:
        """Return ``num_questions``, ``num_likes`` and ``average_karma`` per author.

        Authors missing from the users table are included.
        """
        questions = self.questions.select(F.col("id").alias("question_id"), "user_id")
        return (
            with_counts(questions, "question_id", self.like_counts())
            .groupBy("user_id")
            .agg(
                F.count("*").alias("num_questions"),
                F.sum("num_likes").alias("num_likes"),
            )
            .withColumn("average_karma", ratio("num_likes", "num_questions"))
        )

    def average_karma(self, users: DataFrame | None = None) -> DataFrame:
        """Return each user's average likes per question: 0.0 if no likes, null if no questions.

        If ``users`` is given, only likes on their questions are counted. Defaults to all users.
        """
        user_ids = select_ids_as(self.users, "user_id")
        get_totals = self.author_totals
        if users is not None:
            user_ids = materialize_for_size_estimate(select_ids_as(users, "user_id"))
            get_totals = (
                self._written_by(user_ids).author_totals
                if fits_broadcast(user_ids)
                else get_totals
            )
        return user_ids.join(
            get_totals().select("user_id", "average_karma"), "user_id", "left"
        )

    def _written_by(self, user_ids: DataFrame) -> Forum:
        """Return a Forum with only the questions by a small set of users and the likes on them."""
        questions = self.questions.select("id", "user_id")
        user_questions = materialize_for_size_estimate(
            lookup(questions, user_ids, "user_id", "left_semi", spread_by="id")
        )
        likes = filter_by_existing_parent(self.likes, "question_id", user_questions)
        return Forum({"questions": user_questions, "question_likes": likes})

    def most_liked(self, n: int | None) -> DataFrame:
        """Return the top ``n`` questions sorted by likes, then lowest id. None or -1 returns all."""
        return self._most(self.like_counts(), "num_likes", n)

    def most_followed(self, n: int | None) -> DataFrame:
        """Return the top ``n`` questions by follows, using the same rules as ``most_liked``."""
        return self._most(self.follow_counts(), "num_followers", n)

    def _most(self, counts: DataFrame, metric_col: str, n: int | None) -> DataFrame:
        """Rank question ids first, so that text columns are joined only for the top ``n``."""
        questions = self.questions
        valid_counts = counts.withColumnRenamed("question_id", "id").join(
            questions, "id", "left_semi"
        )
        top_questions = questions.join(
            top_n(valid_counts, [F.desc(metric_col), "id"], n), "id"
        )
        return sort_by_position(
            top_questions.select("position", *questions.columns, metric_col), n
        )

    # Writes

    def save_users(self, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Apply ``(seq, id, fname, lname)`` save requests; return the outcomes and updated users."""
        outcomes = writes.save(self.tables, requests.distinct(), "users")
        return outcomes, overlay(
            self.users, writes.get_latest_saved_rows(outcomes, "users"), ["id"]
        )
