"""Batch jobs that publish and maintain tables.

Each job writes to an ``output`` folder and returns the result read back from it. Reruns overwrite or extend the
existing data. If ``output`` is omitted, the job writes to a temporary location.
"""
