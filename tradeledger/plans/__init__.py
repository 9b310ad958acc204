"""Jobs: each reads a folder of document tables, runs the operators and writes its outputs.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the business defaults,
and returns its headline result as a DataFrame.
"""
