import pytest

from tests.support import get_executed_plan
from tideline.sources.folders import Folder


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the executed plan of each intermediate write, since a result's plan only starts after the last one."""
    plans, original_write = [], Folder.write_rows

    def spy_write_rows(folder, df, *args):
        plans.append(get_executed_plan(df))
        original_write(folder, df, *args)

    monkeypatch.setattr(Folder, "write_rows", spy_write_rows)
    return plans
