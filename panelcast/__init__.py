"""panelcast: financial time-series analytics on Spark.

The library turns raw vendor bar rows for many instruments into clean bars,
computes technical, statistical and text-sentiment features, assembles
time-ordered training sets, fits and combines forecasters, backtests their
predictions with trading costs and reports risk metrics and significance
tests. Every operator is a ``DataFrame -> DataFrame`` function that works on a
panel of instruments at once and keeps the work distributed, including when a
single instrument holds a large share of all rows.
"""

__version__ = "0.1.0"
