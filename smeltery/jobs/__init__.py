"""Batch jobs that read warehouse tables, apply transformation plans and write the results."""
