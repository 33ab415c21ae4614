"""The jobs: each is a function of ``(spark, source_dir, **parameters)`` returning a DataFrame."""

from __future__ import annotations

import importlib
from collections.abc import Callable

# Modules whose public functions of (spark, source_dir) are jobs.
JOB_MODULES = ("strata.plans.medallion", "strata.plans.primitives", "strata.plans.panel",
               "strata.plans.deaths", "strata.plans.effects", "strata.plans.names", "strata.plans.audits",
               "strata.plans.catalog",
               "strata.streaming.commits", "strata.streaming.silver")


def available_jobs() -> dict[str, Callable]:
    """Every job by name: public functions of ``(spark, source_dir)`` that return a DataFrame and
    whose other parameters all have defaults."""
    import inspect
    jobs: dict[str, Callable] = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module_name:
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            if (signature.return_annotation == "DataFrame" and [p.name for p in params[:2]] == ["spark", "source_dir"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                jobs[name] = fn
    return jobs
