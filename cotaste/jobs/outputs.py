"""Output path validation, run before a job starts so that it fails fast."""

import inspect
from collections.abc import Callable
from functools import wraps

from cotaste.sources.writers import require_safe_overwrite


def overwrites_output(param_name: str) -> Callable[[Callable], Callable]:
    """Decorate a job to first check that the directory passed as ``param_name`` is safe to overwrite."""

    def decorator(job: Callable) -> Callable:
        @wraps(job)
        def wrapper(*args, **kwargs):
            bound_args = inspect.signature(job).bind(*args, **kwargs).arguments
            require_safe_overwrite(bound_args["spark"], bound_args[param_name])
            return job(*args, **kwargs)

        return wrapper

    return decorator
