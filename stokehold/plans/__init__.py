"""End-to-end jobs ``job(spark, folder)`` over a folder of Parquet tables, with reference SQL."""
