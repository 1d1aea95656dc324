"""Readers for the feed pages, the raw load table, the state lookup and landing folders."""
