"""Job registry. A job is a public function that takes `spark` and `source_dir` first and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from cliptally.learning import jobs as learning
from cliptally.marts import jobs as marts
from cliptally.plans import build, incremental, late_data, named_tables
from cliptally.quality import jobs as quality
from cliptally.quality import quarantine
from cliptally.reports import jobs as reports
from cliptally.streaming import comments, counters, videos, youtube

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    build,
    incremental,
    late_data,
    named_tables,
    marts,
    quarantine,
    quality,
    reports,
    learning,
)
_STREAMING_MODULES = (counters, youtube, videos, comments)


def parameters(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)


def _is_job(name: str, func: Callable) -> bool:
    returns_dataframe = inspect.signature(func).return_annotation is DataFrame
    return (
        name[0] != "_"
        and parameters(func)[:2] == ["spark", "source_dir"]
        and returns_dataframe
    )


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    module_funcs = {
        name: f
        for name, f in vars(module).items()
        if inspect.isfunction(f) and f.__module__ == module.__name__
    }
    return {name: func for name, func in module_funcs.items() if _is_job(name, func)}


JOBS: dict[str, Job] = {
    name: job
    for module in _BATCH_MODULES + _STREAMING_MODULES
    for name, job in discover_jobs(module).items()
}
