"""Pipelines that unify the raw feeds, publish the film table and keep it up to date."""
