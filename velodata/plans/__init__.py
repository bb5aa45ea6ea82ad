"""Jobs over a folder of landed tables, each a function of (spark, data_dir) returning a DataFrame,
with reference SQL beside them in the ``*_sql`` modules."""
