"""Structured Streaming jobs: continuous tick ingest, payment-message routing and hourly fraud counts.

Ingest and routing are stateless per row: each micro-batch is the batch transformation applied to
the newly arrived files. Exactly-once output comes from the checkpointed file source plus the file
sink's commit log. The hourly counts keep one row an hour in the state store. A restart from the
checkpoint resumes after the last committed batch.
"""
