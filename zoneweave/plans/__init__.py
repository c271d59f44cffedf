"""End-to-end jobs: each wires operators over the landed tables into one Spark plan."""
