"""Spark-native engine for large panels of daily time series.

The package turns raw daily station records into a gap-free, outlier-repaired
daily panel, packs it into per-station series with nested train, validation
and test splits, derives model features and windows, fits one forecaster
across all series, and scores backtests. Every operator is a
``DataFrame -> DataFrame`` function that chains with ``DataFrame.transform``.

Layout:

* ``functions``  column expressions (parsing, calendar, metric terms)
* ``sources``    readers and writers (tables, CSV lines, saved datasets)
* ``operators``  the panel, series, feature, window, evaluation and model steps
* ``plans``      whole jobs and reports over a folder of tables
* ``streaming``  incremental intake of daily files
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's Python steps to workers by value, so they run where it is not installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
