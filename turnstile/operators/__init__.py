"""Reusable DataFrame operators: latest-version selection, dimension lookups, connected groups."""

from turnstile.operators.components import connected_groups
from turnstile.operators.latest import keep_latest
from turnstile.operators.lookup import lookup_join, small_enough

__all__ = ["connected_groups", "keep_latest", "lookup_join", "small_enough"]
