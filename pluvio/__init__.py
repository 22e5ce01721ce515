"""pluvio: weather-station time series and rainfall forecasting on Spark.

Raw station readings become regular hourly series; gaps are reported and
filled without looking ahead; stationarity and correlation diagnostics,
tabular and sequence features, and forecasting models run across many
series at once, in batch and with Structured Streaming.
"""

__version__ = "0.1.0"
