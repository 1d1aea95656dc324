"""Equivalent forms agree: the aggregate by keyed joins and by projection; the lookup from CSV and Parquet."""

import tempfile

from reviewflow.jobs import common
from reviewflow.operators.entities import mart_inputs, project_reviews, project_users, project_venues
from reviewflow.operators.mart import review_aggregate, review_aggregate_from_tables
from reviewflow.operators.staging import stage_reviews
from reviewflow.sources.lookup import read_state_lookup_csv, repeated_state_codes
from tests.helpers import rows_of, same_rows


def test_joined_tables_give_the_projected_aggregate(spark, odd):
    staged = stage_reviews(common.raw(spark, odd))
    lookup = common.lookup(spark, odd)
    joined = review_aggregate_from_tables(project_reviews(staged), project_venues(staged), project_users(staged), lookup)
    ok, why = same_rows(rows_of(joined), rows_of(review_aggregate(mart_inputs(staged), lookup)))
    assert ok, why


def test_lookup_csv_keeps_values_verbatim(spark, odd):
    lookup = common.lookup(spark, odd)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lookup.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(f"{folder}/lookup")
    ok, why = same_rows(rows_of(read_state_lookup_csv(spark, f"{folder}/lookup")), rows_of(lookup))
    assert ok, why
    assert repeated_state_codes(lookup).count() >= 1
