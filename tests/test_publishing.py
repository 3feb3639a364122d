"""Tests for running reports against persisted warehouse tables."""

import pytest

from hazeline.plans import publishing


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="lacks the table city_hour"):
        publishing.run_reports(warehouse, ["pollution_episodes"])
