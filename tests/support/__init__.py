"""Shared test data, assertion helpers and brute-force reference implementations of the queries."""

import pytest

pytest.register_assert_rewrite("tests.support.tables")
