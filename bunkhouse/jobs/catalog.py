"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bunkhouse.jobs import (
    analyses,
    audits,
    estimates,
    exports,
    history,
    layouts,
    loads,
    main_job,
    models,
    reports,
    scripts,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: function
    for module in (
        main_job,
        loads,
        reports,
        exports,
        scripts,
        layouts,
        audits,
        history,
        analyses,
        estimates,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
