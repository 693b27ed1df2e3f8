"""Streaming jobs that update live tables as extract files arrive.

Late data is never dropped, so there are no watermarks, and results are independent of micro-batch boundaries and
restarts. Each job takes ``(spark, source, target)``, processes the available files and returns its table. If ``every``
is set to a trigger interval, the job runs indefinitely instead. Later runs resume from the checkpoint in ``target``.
"""
