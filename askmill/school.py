"""The school directory: departments and their professors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.operators import writes
from askmill.operators.associations import join_to_many
from askmill.operators.constraints import find_orphans, require_no_violations
from askmill.schema import get_foreign_keys
from askmill.sources.dataset import Tables
from askmill.sources.warehouse import open_tables


@dataclass(frozen=True)
class School:
    """Queries over the two school tables. Every result is a DataFrame."""

    tables: Tables

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> School:
        return cls(open_tables(spark, path))

    @property
    def departments(self) -> DataFrame:
        return self.tables["departments"]

    @property
    def professors(self) -> DataFrame:
        return self.tables["professors"]

    def professors_of(self, departments: DataFrame) -> DataFrame:
        """Return the departments' professors, with the department id first as ``source_id``."""
        return join_to_many(departments, self.professors, "department_id")

    def create_departments(self, records: DataFrame) -> DataFrame:
        """Assign new ids to ``(seq, id, name)`` records, failing the batch if any is invalid.

        Raises ``ConstraintError`` if a record already has an id or is missing a required value.
        The result has the same columns as ``records``; commit it to persist it.
        """
        return self._create(records, "departments")

    def create_professors(
        self, records: DataFrame, check_departments: bool = False
    ) -> DataFrame:
        """Assign new ids to professor records, following the rules of ``create_departments``.

        The department foreign key is validated only if ``check_departments`` is set.
        """
        created = self._create(records, "professors")
        if check_departments:
            tables = {"professors": created, "departments": self.departments}
            require_no_violations(
                find_orphans(tables, get_foreign_keys("professors")),
                "unknown departments",
            )
        return created

    def _create(self, records: DataFrame, target: str) -> DataFrame:
        requests = records.distinct().withColumn("target", F.lit(target))
        outcomes = writes.create(
            requests, [target], writes.get_max_stored_ids(self.tables, [target])
        )
        rejected = outcomes.where(F.col("status") != writes.INSERTED).select(
            "seq", "status"
        )
        require_no_violations(rejected, f"cannot create {target}")
        return outcomes.select(*records.columns)
