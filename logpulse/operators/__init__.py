"""DataFrame -> DataFrame transforms.  Each works on batch DataFrames; the
stateless ones work on streaming DataFrames as well."""
