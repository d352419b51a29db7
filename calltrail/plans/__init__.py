"""The jobs: each a function of DataFrames, plus a ``run_<name>(spark, tables_dir)`` form."""
