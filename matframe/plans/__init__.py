"""Jobs: compose operators from the raw tables under one data folder.

Each public function takes ``(spark, data_dir)`` and returns the job's
result as a lazy DataFrame; functions named ``run_*`` also write their
tables and reports to an output folder.
"""
