"""Check in every corpus test that pickled tasks do not need this library on the executors."""

from inspect import isclass, isfunction

import pytest
from pyspark import cloudpickle


@pytest.fixture(autouse=True)
def tasks_are_self_contained(monkeypatch):
    original_reducer = cloudpickle.Pickler.reducer_override

    def checked_reducer(pickler, obj):
        reduced = original_reducer(pickler, obj)
        if reduced is NotImplemented and (isclass(obj) or isfunction(obj)):
            assert not obj.__module__.startswith(
                "halfstar"
            ), f"a task has to import {obj}"
        return reduced

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", checked_reducer)
