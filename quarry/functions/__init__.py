"""Column-level building blocks: expressions that stay inside Spark's generated code."""
