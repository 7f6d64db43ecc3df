"""Whole jobs: reads, operator chains and writes, each callable as ``job(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``
(``salary_history``, ``job_listings``, ``search_pages``, ``search_keywords``,
``prior_salaries``).  Outputs go to fresh folders under the session's shared
checkpoint root, or to paths the caller passes.
"""
