"""Batch jobs that read tables, run operators, persist outputs as needed and return a result.

Every job is called as ``job(spark, data_dir, **options)``. Jobs that write also take
``store_dir``. Reusing a directory resumes or extends the previous run; if it is omitted, the job
uses a new directory under ``spark.checkpoint.dir``. Input files are never modified.
"""
