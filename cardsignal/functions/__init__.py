"""Column expressions that run in the JVM and require no shuffle.

Most take column names and build their result from a single SQL expression. Each ``Column`` operator
costs about a dozen Py4J calls, which adds up to seconds for a table of 200 features.
"""
