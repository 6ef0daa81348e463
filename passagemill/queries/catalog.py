"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from passagemill.queries import (
    answering,
    collection,
    contexts,
    corpus,
    dump,
    embedding,
    indexes,
    scores,
    search,
    streams,
    validation,
)

_INDEXING_MODULES = (dump, corpus, embedding, collection, indexes)
_SERVING_MODULES = (search, contexts, answering, scores, validation)


def batch_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch queries by name."""
    return _get_public_functions(*_INDEXING_MODULES, *_SERVING_MODULES)


def stream_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the streaming queries by name."""
    return _get_public_functions(streams)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a SparkSession and a tables directory."""
    return {**batch_queries(), **stream_queries()}


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
