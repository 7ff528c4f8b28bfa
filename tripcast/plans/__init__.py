"""Marts, reports and jobs built from the operators.

``marts``, ``reports`` and ``weather_reports`` take DataFrames and return
DataFrames; ``jobs`` wires them to a tables folder; ``refresh`` runs the whole
daily refresh; ``deliveries`` finds new and changed trip files;
``fact_merge`` keeps the trip fact up to date month by month, and ``mart_state`` the
sums behind the marts; ``trends`` reports what changes over time;
``duration_model`` learns trip durations; ``sql`` holds DuckDB statements of
what each query returns, used by the tests.
"""
