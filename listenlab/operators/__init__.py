"""DataFrame -> DataFrame building blocks. Every operator is a declarative Spark plan, so Catalyst
prunes columns, pushes filters into the scan and uses partial (map-side) aggregation."""
