"""Jobs of the service, each a function of DataFrames (``run_*`` variants read a table folder).

* ``cleaning``: field parsing, typed and validated snapshot rows, per-file audit;
* ``warehouse``: district repair, latest state, price changes, warehouse writes;
* ``market``: market reports over the warehouse;
* ``features``: modelling population, splits, vocabularies, target encodings;
* ``models``: price models, quantile models, calibration, model bundles;
* ``valuation``: request validation, comparables, similar listings, attribution;
* ``evaluation``: prediction error reports and quality gates;
* ``monitoring``: valuation-log statistics, ledger history, drift;
* ``experiments``: A/B assignment, cleaning, tests and sample sizes.
"""
