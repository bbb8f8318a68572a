"""End-to-end jobs: each reads a directory of input tables, persists its outputs and returns its result.

Every job is called as ``job(spark, input_dir, **options)``, where the options are passed to
:class:`~trackframe.plans.study.Study`:

``output_dir``
    The study directory. Jobs that share one reuse each other's stored tables. If omitted, the job builds all its
    dependencies in a new directory under ``spark.checkpoint.dir``.
``settings``
    A :class:`~trackframe.settings.Settings`.
"""
