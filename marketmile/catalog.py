"""Registry of the jobs that run on a directory of Parquet exports."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketmile import models, plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Discover public ``(spark, data_dir, ...) -> DataFrame`` functions in the job packages."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, models, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member) and member.__module__ == module.__name__
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    returns_dataframe = signature.return_annotation in (DataFrame, DataFrame.__name__)
    return returns_dataframe and list(signature.parameters)[:2] == ["spark", "data_dir"]
