"""Batch jobs that write to a store.

A job that takes a ``run_id`` can be resumed by rerunning it with the same id: committed writes are
skipped. Each write is also tagged with its step, so different jobs can share a ``run_id``.
"""
