"""Whole jobs: each public function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding one Parquet file per table.  Jobs that must
write results do so below the session's shared checkpoint folder (see
``tessera.session.workspace``) unless an output path is given.
"""
