"""Native Spark SQL column expressions. None of them raises on malformed input strings."""
