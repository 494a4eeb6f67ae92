"""The jobs, by subject.

Each module has functions on DataFrames, and runnable jobs that take a session and a data folder and return
their result. Jobs that write also take a ``target``, the root of a `gleanery.sources.store.Store`.
A ``.sql`` file beside a module restates a job in DuckDB's SQL, and the tests hold the job to it.
"""
