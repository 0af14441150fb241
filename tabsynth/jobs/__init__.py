"""Runnable jobs: each reads the tables under a folder and returns a DataFrame.

Every job is a function ``job(spark, root)`` where ``root`` is a folder of
Parquet tables (``brand_profiles.parquet`` and so on).  The jobs only wire
tables to operators; the work lives in :mod:`tabsynth.operators`.
"""
