"""Structured Streaming jobs.

``start_*`` functions start a restartable query and return it. Functions taking
``(spark, data_dir)`` run such a query over all available data in that directory's standard tables
and return its output.
"""
