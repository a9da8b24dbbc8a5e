"""Reusable DataFrame operators that Spark lacks as single built-ins.

* ``ranking``: exact global row numbers, NTILE and exact per-group quantiles without
  funnelling rows through a single partition;
* ``voting``: majority-vote lookups (value most often seen with a key);
* ``nearest``: k nearest rows by distance within an equi-join key.
"""
