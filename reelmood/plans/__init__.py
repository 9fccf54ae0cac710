"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory contains the input tables defined in ``reelmood.sources.inputs``. Queries that
write take an ``output_dir``, which defaults to a new directory under the session's checkpoint
directory. Queries expressible in SQL have an equivalent statement in ``sql/``; see
``reelmood.plans.statements``.
"""
