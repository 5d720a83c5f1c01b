"""Restartable streaming pipelines that update the lake's tables as files arrive.

Each builder takes streaming DataFrames and returns a
:class:`~fairlake.streaming.arrivals.StreamingPipeline`, so the caller chooses the source and
whether to process the available data once or keep running.
"""
