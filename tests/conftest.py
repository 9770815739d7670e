"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import pytest

from loanmart.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="loanmart-tests")
    yield session
    session.stop()
