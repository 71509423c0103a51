"""casefeed: Spark jobs that turn wide feeds of cumulative counts into daily panels.

A wide feed has one row per location (province_state, country_region, lat, lon)
and one column per day holding the running total up to that day. The library
reads such feeds, aligns several of them, turns running totals into per-day
increments, numbers the result densely and publishes it, and it validates,
compares and rolls up feeds and the live report log that extends them.

Every job is a composition of DataFrame operations so that Catalyst plans it
and the work is spread over the cluster; see the README for the job list.
"""

__all__ = ["jobs"]
