"""Incremental jobs on Structured Streaming.

Landed files are read with ``readStream`` and processed in micro-batches with
``foreachBatch``; :mod:`repairlens.streaming.versions` keeps the output tables.
The stream's checkpoint makes a restart resume after the last committed batch.
"""
