"""Audits of the crawls that fetch the feeds."""
