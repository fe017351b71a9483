"""What the physical plans of a job did."""

import io
import re
from collections.abc import Iterator
from contextlib import redirect_stdout

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def get_plan_text(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as text:
        rows.explain("formatted")
    return text.getvalue()


def _walk_plan(step: JavaObject) -> Iterator[JavaObject]:
    yield step
    if step.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(step.executedPlan())
    elif step.nodeName().endswith("QueryStage"):
        yield from _walk_plan(step.plan())
    for index in range(step.children().size()):
        yield from _walk_plan(step.children().apply(index))


def collect_plan_metric(rows: DataFrame, step_name: str, metric: str) -> list[int]:
    """Run a plan, and return one metric of each step whose name matches."""
    rows.collect()
    steps = _walk_plan(rows._jdf.queryExecution().executedPlan())
    return [
        step.metrics().apply(metric).value()
        for step in steps
        if re.match(step_name, step.nodeName())
    ]


def count_shuffled_rows(rows: DataFrame) -> int:
    return sum(collect_plan_metric(rows, "Exchange", "shuffleRecordsWritten"))


def count_files_read(rows: DataFrame) -> int:
    return sum(collect_plan_metric(rows, "Scan parquet", "numFiles"))
