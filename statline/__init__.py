"""statline: profiling, cleaning, feature engineering and model evaluation on Spark tables.

Every operator is a function from DataFrame to DataFrame built from Spark SQL expressions and
``pyspark.ml``. Fitted statistics (fences, means, bin edges, scaler state) are small aggregates
computed in one pass over many columns and applied as literals in a narrow projection.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
