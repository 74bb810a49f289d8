"""Every job that has a DuckDB statement of its result must return exactly those rows, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from tagloom.plans import ( search_jobs,
                           )
from tagloom.plans.common import expected_sql
from tests.compare import diff
SLOW = {"incremental_training_set": search_jobs.incremental_training_set}


def test_incremental_training_set_matches_sql(spark, odd_dir):
    name = "incremental_training_set"
    assert diff(SLOW[name](spark, odd_dir), odd_dir, expected_sql(name)) is None
