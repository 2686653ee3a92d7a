"""Complete jobs. Each public function takes ``(spark, data_dir)``, reads the
tables of that folder and returns a DataFrame; a few also write files."""
