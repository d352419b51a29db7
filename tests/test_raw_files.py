"""Raw export files: parsing, header audit, quarantine, export and entry jobs."""

from __future__ import annotations

import datetime as dt

import brute
import pytest
from compare import assert_matches_sql, duck_for

from calltrail.plans import raw_files as R
from calltrail.plans.profile import feature_table, subscriber_profile


def test_header_check_matches_sql(spark, odd_dir):
    assert_matches_sql(R.run_csv_header_check(spark, odd_dir), duck_for(odd_dir), R.CSV_HEADER_CHECK_SQL)
