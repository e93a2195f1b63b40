"""Job plans: each public function taking ``(spark, root)`` reads the tables
under ``root`` and returns the job's result as a lazy DataFrame."""
