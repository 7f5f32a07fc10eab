"""Run configured SQL statements as a pipeline of named steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class SqlStep:
    """A SQL statement and the name of its result.

    The statement references inputs and earlier results as ``{name}`` and parameters as ``:name``.
    """

    name: str
    statement: str


class StepError(RuntimeError):
    """Raised when a step fails. The remaining steps are skipped."""


def run_steps(
    spark: SparkSession,
    steps: Sequence[SqlStep],
    inputs: Mapping[str, DataFrame],
    params: Mapping[str, object] | None = None,
) -> dict[str, DataFrame]:
    """Run the steps in order and return their results, keyed by step name.

    ``params`` are passed as bind parameters. Results stay lazy, so Catalyst optimises across steps,
    and no temporary views are left in the session. An intermediate step that no later step
    references is treated as a validation check and evaluated eagerly.
    """
    results: dict[str, DataFrame] = {}
    for step_number, step in enumerate(steps, start=1):
        try:
            results[step.name] = spark.sql(
                step.statement, args=dict(params or {}), **{**inputs, **results}
            )
            downstream_sql = [
                later_step.statement for later_step in steps[step_number:]
            ]
            if downstream_sql and not any(
                f"{{{step.name}}}" in sql for sql in downstream_sql
            ):
                results[step.name].write.format("noop").mode("overwrite").save()
        except (PySparkException, KeyError) as error:
            raise StepError(
                f"step {step_number} ({step.name}) failed: {error}"
            ) from error
    return results
