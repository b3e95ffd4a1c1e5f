"""Job registry for schedulers and the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from mergewright.plans.access import jobs as access
from mergewright.plans.cutover import jobs as cutover
from mergewright.plans.engagement import jobs as engagement
from mergewright.plans.finance import jobs as finance
from mergewright.plans.leads import jobs as leads
from mergewright.plans.loading import jobs as loading
from mergewright.plans.merging import jobs as merging
from mergewright.plans.models import jobs as models
from mergewright.plans.profiles import jobs as profiles
from mergewright.plans.quality import jobs as quality
from mergewright.plans.workload import jobs as workload
from mergewright.streaming import jobs as streaming

_JOB_MODULES = (
    loading,
    merging,
    quality,
    cutover,
    access,
    finance,
    leads,
    engagement,
    profiles,
    workload,
    models,
    streaming,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``jobs`` modules' public functions by name. Each takes a session, data folder and options."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
