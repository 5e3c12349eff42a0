"""Query plans: each public function takes ``(spark, base)`` where ``base`` is the
folder holding the stored tables, and returns a DataFrame. SQL constants next to
them state the same results for DuckDB over the same tables, for testing."""
