"""Ready-to-run jobs taking (spark, tables_dir): read the exports, run the operators, write the outputs."""
