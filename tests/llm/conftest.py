import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from offerloom.llm import frames, mixing, packing


@pytest.fixture
def largest_slices(monkeypatch):
    """Record the maximum rows any of 100 tasks would sort for each prefix sum in mixing or packing."""
    max_partition_sizes = []

    def prefix_sum_spy(df, output_col, *, ticket, **kwargs):
        max_partition_sizes.append(
            df.groupBy(F.floor(ticket * 100)).count().agg(F.max("count")).first()[0]
        )
        return frames.with_total_before(df, output_col, ticket=ticket, **kwargs)

    for module in (mixing, packing):
        monkeypatch.setattr(module, "with_total_before", prefix_sum_spy)
    return max_partition_sizes


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch):
    """Fail if serialized task code would require offerloom to be installed on the executors."""
    original_reducer = cloudpickle.Pickler.reducer_override

    def validating_reducer(pickler, item):
        module = str(getattr(item, "__module__", ""))
        assert module.startswith("offerloom.llm") or not module.startswith(
            "offerloom"
        ), f"a task needs {item}"
        return original_reducer(pickler, item)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", validating_reducer)
