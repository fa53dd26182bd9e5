"""rdfloom: turn relational tables and nested JSON into a knowledge graph with Spark.

Mapping rules (a small table) compile to DataFrame column expressions; the
rest is ordinary Spark: batch reads and writes, Structured Streaming over topic
folders, and a handful of shuffles where statements from many records meet
(set semantics, grouping by subject, de-duplication).
"""

__version__ = "0.1.0"
