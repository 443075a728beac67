"""tabforge: tabular machine-learning data work as Spark DataFrame jobs.

Raw tables go in; profiles, cleaned and encoded feature tables, merged labels,
graph, vector and image features, reproducible splits, MLlib models and
evaluation tables come out. Every operator is a DataFrame transformation (or a
``pyspark.ml`` stage), so Catalyst plans it and the cluster runs it.

Layout:
    functions/  Column expressions (text parsing, numeric clean-up, arrays).
    operators/  DataFrame -> DataFrame operators (imputation, encoding,
                profiling, splits, graphs, models, metrics, ...).
    sources/    Table, CSV and file readers and writers, model persistence.
    plans/      Named jobs over the project tables, one module per domain.
    streaming/  Structured Streaming jobs over the machine reading feed.
"""

__version__ = "0.1.0"
