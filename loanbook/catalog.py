"""All jobs by name. A job takes a session and a folder, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loanbook.audit import jobs as audit
from loanbook.models import jobs as models
from loanbook.plans import jobs as plans
from loanbook.quality import jobs as quality
from loanbook.reports import jobs as reports
from loanbook.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (plans, reports, quality, audit, streaming, models)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
