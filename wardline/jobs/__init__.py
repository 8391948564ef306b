"""End-to-end jobs that read inputs and publish outputs.

A job validates its inputs, writes its tables and reports to a draft release, and checks its control totals
before publishing. It returns a ``Release`` for reading the outputs.
"""
