"""End-to-end, restartable Spark jobs.

Each job is a function ``(spark, source, ..., output, *, parameters)`` that writes all of its data
under ``output`` and returns its main result, read back from that location. Streaming jobs store their
checkpoints there too, so rerunning with the same ``output`` processes only new input.
Use ``python -m tideweir`` to run any job from the command line.
"""
