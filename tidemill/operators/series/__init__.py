"""Time-series operators.

A *series catalog* has one row per series: ``series_id``, ``name`` and ``tags``. *Points* have ``series_id``, ``ts``
and ``value``, with at most one row per series and timestamp. A null value is distinct from a missing point.

Points can be heavily skewed toward one series, so operators on raw points use the range-partitioned scans in
``tidemill.operators.ordered``. After bucketing, a series has at most one row per time bucket, so standard window
functions are used.
"""
