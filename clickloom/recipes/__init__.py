"""Short example queries, each showing a scalable PySpark equivalent of one SQL idiom.

They are starting points for analysts migrating warehouse SQL to this library. Like the jobs
in ``plans``, each reads a directory of input tables and has a matching ``<JOB>_SQL`` query.
"""
