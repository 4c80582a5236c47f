"""Jobs and queries wired to tables.

Each public function takes ``(spark, data_dir)`` plus keyword parameters,
reads the raw landing rows and the stored warehouse exported in
``data_dir`` and returns a lazy DataFrame (jobs with side effects also
write their tables and say so in their docstrings).
"""
