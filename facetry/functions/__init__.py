"""Column builders.  Each returns a native Spark ``Column``; none is a UDF."""
