"""Every job and report as a function of `(spark, data_dir)` over an exported warehouse.

Reports read the export directly. Jobs run against a scratch warehouse seeded from the exported
tables and return what they wrote there, so the export is never modified. Each module has a
`<module>_sql` counterpart with equivalent DuckDB SQL, which the tests use as a reference.
"""
