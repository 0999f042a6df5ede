"""Table operators: profiling, missing values, outliers, correlation, features, encoding, ordering and models."""
