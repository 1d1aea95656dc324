"""Spark jobs for a daily feed of restaurant reviews.

The feed delivers nested JSON review documents page by page. The jobs land
them in daily folders, load them into a raw table, flatten and deduplicate
them into a staging table, extract typed review, user and venue tables and
maintain a daily aggregate enriched with a state lookup. Quality checks,
a trailing-window extract and trend queries sit on top of the aggregate.

Every step is a DataFrame transformation; writes go through
:class:`reviewflow.plans.store.TableStore`.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
