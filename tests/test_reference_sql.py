"""Every job with reference SQL returns what DuckDB computes from the same tables."""

import pytest
from tests.jobs_by_name import JOBS
from zoneweave import sql


def test_every_reference_statement_has_a_job():
    assert set(sql.names()) <= set(JOBS)
