"""tessera: DataFrame-in, DataFrame-out analytics jobs on Spark.

The package is organised by role:

* ``sources``   - readers and parsers that turn raw tables, text lines and feeds into typed rows;
* ``functions`` - column expressions (JVM-rule splitting, strict number parsing, vector maths);
* ``operators`` - reusable relational, statistical, learning and graph operators;
* ``plans``     - the named jobs that combine operators over the project tables;
* ``streaming`` - Structured Streaming jobs (file-drop word counts, feeds, online learners).
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
