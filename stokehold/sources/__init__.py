"""Reading and writing: landing folders, versioned Parquet state, DOCX/XLSX codecs run in tasks."""
