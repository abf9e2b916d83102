"""Query registry: every public function of a `queries` module, each taking a session and a dataset directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pennant.plans.audit import queries as audit
from pennant.plans.dimension import queries as dimension
from pennant.plans.ingest import queries as ingest
from pennant.plans.load import queries as load
from pennant.plans.models import queries as models
from pennant.plans.quality import queries as quality
from pennant.plans.report import queries as report
from pennant.plans.trends import queries as trends
from pennant.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in pipeline order."""
    return {
        name: member
        for module in (
            ingest,
            quality,
            load,
            dimension,
            report,
            trends,
            audit,
            models,
            streaming,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
