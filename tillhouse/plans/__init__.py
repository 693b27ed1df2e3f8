"""Load jobs for individual layers, single tables and the full refresh.

``load_*`` functions operate on layers that are already open. The jobs that wrap them take ``(spark, source, target)``,
where ``source`` is an extract directory or a warehouse, and return a report. Without a target, they perform a dry run
that writes to the session's checkpoint directory.
"""
