"""Jobs: each binds operators to the Parquet tables in a folder and returns
the job's result as a DataFrame.  Jobs that publish tables take an optional
``out_dir`` and write their outputs (and quarantines) under it."""
