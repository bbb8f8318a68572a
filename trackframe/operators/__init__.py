"""``DataFrame -> DataFrame`` transformations for tracking data, chainable with ``DataFrame.transform``.

Fixes can be heavily skewed towards one individual or location, so no operator processes a whole track or a whole
site in a single task. Fixes are grouped by individual *and* day, or by grid cell. Windows are partitioned by
individual alone only for tables of bounded size, with one row per hour, night or day.
"""
