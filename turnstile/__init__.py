"""turnstile: revenue analytics for ticketed events, written as Spark DataFrame jobs.

Raw order exports, food-and-drink and shop files are ingested, parsed, flattened
and versioned into a star schema; revenue per match, audits, KPIs and a ridge
revenue forecast are computed on top of it. Every step is a lazy DataFrame plan.
"""

__version__ = "0.1.0"
