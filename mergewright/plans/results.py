"""Result types for checks, loads and merges."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from mergewright.workspace import materialize_with_metrics

Job = Callable[..., DataFrame]


class CheckResult(NamedTuple):
    """The output rows of a check and whether it passed."""

    rows: DataFrame
    passed: bool


def fails_on(condition: str) -> Callable[[Job], Job]:
    """Mark a job as a check that fails if any result row matches the SQL predicate `condition`."""

    def decorator(job: Job) -> Job:
        job.failure = condition
        return job

    return decorator


def run_with_verdict(job: Job, *args, **options) -> CheckResult:
    """Run a job once and return its rows and pass/fail status. Jobs not marked as checks always pass."""
    result_df = job(*args, **options)
    if not hasattr(job, "failure"):
        return CheckResult(result_df, passed=True)
    result_df, metrics = materialize_with_metrics(
        result_df, failures=count_if(expr(job.failure))
    )
    return CheckResult(result_df, passed=not metrics["failures"])


@dataclass(frozen=True)
class TableOutcome:
    """Row counts for one table's reload or merge. Discarded rows have no master record and are not failures."""

    table_name: str
    source_rows: int
    matched_rows: int
    expected_rows: int
    target_rows: int
    divergent_rows: int

    @property
    def discarded_rows(self) -> int:
        return self.source_rows - self.matched_rows

    @property
    def status(self) -> str:
        return (
            "OK"
            if self.target_rows == self.expected_rows and not self.divergent_rows
            else "DIVERGE"
        )

    def __str__(self) -> str:
        return (
            f"{self.table_name}: {self.source_rows} source, {self.matched_rows} matched, "
            f"{self.discarded_rows} discarded, {self.target_rows} of {self.expected_rows} written, "
            f"{self.divergent_rows} divergent"
        )
