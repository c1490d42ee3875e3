"""Named jobs. Each takes ``(spark, data_dir)``, reads the tables it needs below
``data_dir`` and returns a DataFrame; jobs that write tables return the table read back."""
