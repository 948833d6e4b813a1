"""Jobs built from the operators: crash layers, reports, checks and passenger analytics.

Each job module offers DataFrame transforms (frames in, frame out) and jobs of
``(spark, source_dir)`` that read the stored feeds under ``source_dir``.
"""
