"""Named jobs: each takes ``(spark, root)`` where ``root`` is the folder holding
the stored tables (``<root>/<table>.parquet``) and returns a lazy DataFrame."""

from __future__ import annotations

import importlib
import inspect

_MODULES = ["races", "marathon_pages", "catalog", "survey", "models", "loads", "streams"]


def available() -> dict:
    """Every job function of this package by name (public functions of the
    job modules whose parameters are exactly ``(spark, root)``)."""
    out = {}
    for name in _MODULES:
        mod = importlib.import_module(f"paceline.jobs.{name}")
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or fname.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                out[fname] = fn
    return out
