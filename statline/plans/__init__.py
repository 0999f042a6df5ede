"""Jobs that compose the operators over the hitters tables, with DuckDB SQL stating their results."""
