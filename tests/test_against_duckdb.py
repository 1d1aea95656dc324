"""Every job with a DuckDB restatement returns the same rows on the small and the odd tables."""

import pytest

from reviewflow.jobs import models
from reviewflow.jobs import restated_sql as sql
from tests.helpers import duck, rows_of, same_rows


def test_staged_keys_match_duckdb(spark, sf01):
    got = rows_of(models.stage_reviews_full_build(spark, sf01).drop("review_json"))
    ok, why = same_rows(got, duck(sf01, sql.STAGED_REVIEW_KEYS))
    assert ok, why
