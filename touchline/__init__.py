"""touchline: football forecasting and backtesting on Spark.

Raw match and shot feeds are flattened into typed tables, shot-level expected
goals are turned into exact scoreline distributions, time-weighted
Dixon-Coles team-strength models are fitted for every league and matchday in
parallel, and their forecasts are scored in walk-forward backtests. General
table operators (reshaping, incremental loading, data-quality checks and
column helpers) sit beside the football jobs. Every operator takes and
returns DataFrames.
"""

__version__ = "0.1.0"
